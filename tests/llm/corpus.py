"""Small synthetic document tables, and edge-case rows that every operator must handle."""

import hashlib
import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from streetpulse.llm.queries import TOKENIZER_FILE
from tests.compare import collect_records

# Column and variable names that the operators use internally, added to inputs to test for name collisions.
CLASHING_NAMES = """anchor component count digest document end found gaps group i lane length matches n node number rank
    row score size spans start value version word words""".split()

EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r "),
    (9004, "twice the same row"),
    (9004, "twice the same row"),
    (9005, "one id with one text"),
    (9005, "and with another"),
    (None, "no id at all"),
    (None, None),
    (9006, "\ufeffÉmile\u00a0sagt: \U0001f600 \x00 ça\u2003va İ\x1f\x85 <|endoftext|>"),
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        _number_to_word(rng.randrange(vocabulary)) for _ in range(num_words)
    )


def _number_to_word(number: int) -> str:
    return "w" + str(number).translate(str.maketrans("0123456789", "ghijklmnop"))


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a table from (id, text[, source]) rows, with an extra column for each of ``CLASHING_NAMES``."""
    rows = [(*row, None)[:3] for row in rows]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array([row[2] for row in rows], pa.string()),
        "n_chars": pa.array(
            [None if row[1] is None else len(row[1]) for row in rows], pa.int64()
        ),
    }
    return pa.table(
        columns
        | {name: pa.array(["mine"] * len(rows), pa.string()) for name in CLASHING_NAMES}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows)).coalesce(3)


def write(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read(folder: str, name: str, *columns: str) -> list:
    return collect_records(
        pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    )


def read_texts(folder: str) -> list:
    return read(folder, "documents", "doc_id", "text")


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def runs(positions: Iterable[int]) -> list[dict]:
    """Merge consecutive positions into sorted, end-exclusive spans."""
    spans = []
    for position in sorted(set(positions)):
        if spans and spans[-1]["end"] == position:
            spans[-1]["end"] += 1
        else:
            spans.append({"start": position, "end": position + 1})
    return spans


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Like ``assert_same``, for results with nested columns."""
    assert sorted(map(tuple, collect_records(actual)), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
