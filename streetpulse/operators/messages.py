"""Encode, decode and validate ping messages (location topic) and edge messages (result topic).

All transforms are row-level, so they work on both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.functions import strict_json
from streetpulse.functions.clock import parse_device_time
from streetpulse.functions.expressions import once
from streetpulse.functions.geodesy import is_valid_coordinate

MESSAGE_ID = ["topic", "msg_partition", "msg_offset"]

# Sort key for a driver's pings decoded from messages.
MESSAGE_PING_ORDER = ["event_time", "msg_partition", "msg_offset"]

# Sort key for messages within a topic.
ARRIVAL_ORDER = ["received_at", "msg_partition", "msg_offset"]

# JSON field names of the two formats. Edge fields map to their column names.
PING_MEMBERS = ("driverId", "time", "lat", "long")
EDGE_MEMBERS = {
    "driverId": "driver_id",
    "dayOfWeek_Hour": "day_hour",
    "p1": "p1",
    "p2": "p2",
    "edge": "edge",
}

_INTEGER_ID = r"\A[+-]?\d{1,18}\z"
_OFFSET_BITS = 48


def validate_ping_messages(messages: DataFrame) -> DataFrame:
    """Add typed ping columns and a rejection ``reason`` (null if valid) to location messages.

    Only rejected messages keep their raw bytes, so a validated batch is cheap to cache.
    """
    driver, time, lat, lng = (
        F.col("values")[index] for index in range(len(PING_MEMBERS))
    )
    ping = F.struct(
        F.col("values").isNotNull().alias("is_object"),
        F.coalesce(
            strict_json.as_string(driver), strict_json.as_integer_text(driver)
        ).alias("driver_id"),
        strict_json.as_number(lat).alias("lat"),
        strict_json.as_number(lng).alias("lng"),
        parse_device_time(strict_json.as_string(time)).alias("event_time"),
    )
    reason = (
        F.when(F.col("msg_value").isNull(), "no_value")
        .when(~F.col("is_object"), "not_object")
        .when(F.col("driver_id").isNull(), "bad_driver")
        .when(~is_valid_coordinate(), "bad_position")
        .when(F.col("event_time").isNull(), "bad_time")
    )
    return (
        messages.withColumn(
            "values", strict_json.parse(F.col("msg_value"), PING_MEMBERS)
        )
        .withColumn("ping", once(ping))
        .select(*messages.columns, "ping.*")
        .withColumn("reason", reason)
        .withColumns(
            {
                name: F.expr(f"if(reason IS NULL, NULL, {name})")
                for name in ("msg_key", "msg_value")
            }
        )
        .drop("is_object")
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the pings from messages that passed validation."""
    return validated.filter("reason IS NULL").drop("reason", "msg_key", "msg_value")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their raw bytes and rejection ``reason``."""
    return validated.filter("reason IS NOT NULL").drop(
        "driver_id", "lat", "lng", "event_time"
    )


def decode_pings(messages: DataFrame) -> DataFrame:
    return filter_accepted(validate_ping_messages(messages))


def as_ping_table(decoded: DataFrame) -> DataFrame:
    """Convert one topic's decoded pings to the archive schema, deriving ``ping_id`` from partition and offset."""
    ping_id = (
        f"shiftleft(bigint(msg_partition), {_OFFSET_BITS}) + msg_offset AS ping_id"
    )
    return decoded.selectExpr(
        ping_id, "driver_id", "lat", "lng", "event_time", "received_at"
    )


def encode_pings(records: DataFrame, topic: str) -> DataFrame:
    """Add ``topic``, ``msg_key`` and ``msg_value`` to parsed CSV records.

    The format requires an integer driver ID, so otherwise valid records without one get the status 'text_driver'.
    """
    id_text = F.trim("driver_id")
    numeric_id = F.when(id_text.rlike(_INTEGER_ID), id_text.try_cast("bigint"))
    values = (numeric_id, F.col("time_text"), F.col("lat"), F.col("lng"))
    return records.withColumns(
        {
            "status": F.when(
                (F.col("status") == "ok") & numeric_id.isNull(), "text_driver"
            ).otherwise(F.col("status")),
            "topic": F.lit(topic),
            "msg_key": F.concat(F.lit('{"driverId": '), numeric_id, F.lit("}")),
            "msg_value": F.to_json(
                F.struct(
                    *(value.alias(name) for name, value in zip(PING_MEMBERS, values))
                )
            ),
        }
    )


def segment_key() -> Column:
    """Return the edge message key, an MD5 of the hour of the week and both points. Keys are shared across drivers."""
    return F.md5(F.concat("day_hour", "p1", "p2"))


def driver_segment_key() -> Column:
    """Return a key that includes the driver ID, for compacted topics that must retain every driver's weight."""
    return F.md5(F.concat_ws("|", "driver_id", "day_hour", "p1", "p2"))


def encode_edges(edges: DataFrame, key: Column) -> DataFrame:
    """Add ``msg_key`` and the JSON ``msg_value`` to labelled edges."""
    fields = (F.col(column).alias(field) for field, column in EDGE_MEMBERS.items())
    return edges.withColumns(
        {"msg_key": key, "msg_value": F.to_json(F.struct(*fields))}
    )


def audit_edge_messages(messages: DataFrame) -> DataFrame:
    """Add a ``status`` and the five edge columns (all null if the payload is invalid) to result messages."""
    *text_fields, weight = (
        F.col("values")[index] for index in range(len(EDGE_MEMBERS))
    )
    typed_fields = (
        *map(strict_json.as_string, text_fields),
        strict_json.as_integer_text(weight).try_cast("int"),
    )
    parsed_edge = F.struct(
        *(
            value.alias(column)
            for column, value in zip(EDGE_MEMBERS.values(), typed_fields)
        )
    )
    is_complete = " AND ".join(
        f"found.{column} IS NOT NULL" for column in EDGE_MEMBERS.values()
    )
    status = (
        F.when(F.col("msg_value").isNull(), "delete")
        .when(F.col("edge").isNull(), "damaged")
        .when(F.col("msg_key").isNull(), "no_key")
        .when(F.col("msg_key") != segment_key().cast("binary"), "wrong_key")
        .otherwise("ok")
    )
    return (
        messages.withColumn(
            "values", strict_json.parse(F.col("msg_value"), list(EDGE_MEMBERS))
        )
        .withColumn("found", once(parsed_edge))
        .withColumn(
            "sound", F.expr(f"if({is_complete} AND found.edge >= 1, found, NULL)")
        )
        .select(*messages.columns, "sound.*")
        .withColumn("status", status)
    )
