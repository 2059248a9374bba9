"""Shared helpers for document tables, which have an integer ``doc_id``, a ``text`` and any additional columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.plans.scratch import materialize
from streetpulse.settings import Setting

# Maximum number of fixed-size records for a broadcast join. Above this threshold, both sides are shuffled.
MAX_BROADCAST_RECORDS = Setting("spark.streetpulse.llm.maxBroadcastRecords", 2_000_000)


def document_key() -> Column:
    """Build the ``document`` join key from the id and text hash, so it works even with null or duplicate ids.

    The key is cast to the type it has when read back from storage. Otherwise joins would add an implicit cast,
    preventing shuffle reuse.
    """
    return (
        F.struct("doc_id", F.xxhash64("text"))
        .cast("struct<doc_id: bigint, version: bigint>")
        .alias("document")
    )


def with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique row id column, materializing the result so that task retries cannot change the ids."""
    return materialize(df.withColumn(id_column, F.monotonically_increasing_id()))


def prepare_join_side(
    df: DataFrame, records_per_row: Column | None = None
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is within the broadcast threshold.

    For rows containing arrays, ``records_per_row`` gives the number of records each row counts as.
    """
    df = materialize(df)
    n_records = (
        df.count()
        if records_per_row is None
        else df.agg(F.sum(records_per_row)).first()[0] or 0
    )
    return (
        F.broadcast(df)
        if n_records <= MAX_BROADCAST_RECORDS.get(df.sparkSession)
        else df
    )


def join_by_document(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on the ``document`` key, nesting the document columns in a ``row`` struct to avoid name collisions."""
    return documents.select(F.struct("*").alias("row"), document_key()).join(
        results, "document", how
    )
