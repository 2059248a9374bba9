"""Ping CSV files: a header ``driverId,lat,long,time``, then unquoted records.

Files are read as numbered lines and typed afterwards, so that every bad line can be reported with its place.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetpulse.functions.clock import parse_device_time
from streetpulse.functions.expressions import once
from streetpulse.functions.geodesy import is_valid_coordinate
from streetpulse.plans.joins import lookup_join
from streetpulse.plans.scratch import materialize

log = logging.getLogger(__name__)

CSV_COLUMNS = ("driverId", "lat", "long", "time")

_PLAIN_DECIMAL = r"\A[+-]?\d+(\.\d+)?\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines at ``path``, with ``file_path``, ``file_id`` (1-based, in path order) and ``line_no``.

    Large files are read in parallel splits; only each split's line count is needed to number the lines.
    Logs a warning for files with an unexpected header, since their columns may not match the schema.
    """
    split_keys = ["file_path", "split_start"]
    lines = materialize(
        spark.read.text(path).select(
            "_metadata.file_path",
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line_text"),
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("row_id").alias("last_row_id"))
        .select(
            *split_keys,
            F.dense_rank()
            .over(Window.orderBy("file_path"))
            .cast("long")
            .alias("file_id"),
            (F.sum("lines").over(file_window) - F.col("last_row_id")).alias("shift"),
        )
    )
    lines = lookup_join(lines, split_offsets, split_keys).selectExpr(
        "file_path", "file_id", "row_id + shift AS line_no", "line_text"
    )
    _log_unexpected_headers(lines)
    return lines


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each line, plus typed ping columns that are null unless it is 'ok'.

    Headers and blank lines are dropped. ``time_text`` preserves the original timestamp string.
    """
    driver_id, lat, lng, time = (
        F.get("fields", index) for index in range(len(CSV_COLUMNS))
    )
    record = F.struct(
        (F.size("fields") == len(CSV_COLUMNS)).alias("complete"),
        driver_id.alias("driver_id"),
        _parse_plain_decimal(F.trim(lat)).alias("lat"),
        _parse_plain_decimal(F.trim(lng)).alias("lng"),
        parse_device_time(F.trim(time)).alias("event_time"),
        F.trim(time).alias("time_text"),
    )
    status = (
        F.when(~F.col("record.complete"), "bad_shape")
        .when(F.col("record.driver_id") == "", "bad_driver")
        .when(~is_valid_coordinate("record.lat", "record.lng"), "bad_position")
        .when(F.col("record.event_time").isNull(), "bad_time")
        .otherwise("ok")
    )
    parsed_columns = ("driver_id", "lat", "lng", "event_time", "time_text")
    return (
        lines.filter("line_no != 1 AND trim(line_text) != ''")
        .withColumn("fields", F.split("line_text", ",", len(CSV_COLUMNS) + 1))
        .withColumn("record", once(record))
        .withColumn("status", status)
        .withColumns(
            {
                name: F.expr(f"if(status = 'ok', record.{name}, NULL)")
                for name in parsed_columns
            }
        )
        .drop("fields", "record")
    )


def _log_unexpected_headers(lines: DataFrame) -> None:
    expected_header = ",".join(CSV_COLUMNS)
    invalid_headers = lines.filter(
        (F.col("line_no") == 1) & (F.trim("line_text") != expected_header)
    )
    count, example_path = invalid_headers.agg(F.count("*"), F.min("file_path")).first()
    if count:
        log.warning(
            "%d file(s), such as %s, do not start with the header %s",
            count,
            example_path,
            expected_header,
        )


def _parse_plain_decimal(text: Column) -> Column:
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))
