"""A small labelled corpus in which every fourth document is toxic. The toxic words are synthetic."""

import pyarrow as pa

from tests.llm.corpus import generate_text

TOXIC_WORDS = "blorgface snarkwit gronk"
TRAINING_DOCUMENTS = [
    (doc_id, f"{generate_text(doc_id, 40, 300)} {TOXIC_WORDS * (doc_id % 4 == 0)}")
    for doc_id in range(200)
]
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]


def make_label_table(rows: list[tuple]) -> pa.Table:
    ids, labels = ([row[column] for row in rows] for column in (0, 1))
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "toxic": pa.array(labels, pa.int32())}
    )
