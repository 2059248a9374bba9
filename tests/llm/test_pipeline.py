"""Stage-by-stage tests for the corpus pipeline. The credential in the test data is fake."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from streetpulse.plans.scratch import materialize
from tests.compare import assert_same, collect_records
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document_table,
    generate_text,
    tokenizer_file,
    write,
)
from tests.llm.labelled import TOXIC_WORDS, LABELS, TRAINING_DOCUMENTS, make_label_table

BENCHMARK_TEXT = generate_text(1000, 20)
BENCHMARK = pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]})


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        *TRAINING_DOCUMENTS,
        *EDGE_CASE_DOCUMENTS,
        (500, generate_text(500, 200)),
        (501, generate_text(500, 198)),
        (502, f"{generate_text(502, 50)} {BENCHMARK_TEXT}"),
        (503, "log in with password=made-up-7Qx please"),
    ]
    data_dir = write(
        tmp_path,
        documents=make_document_table(rows),
        labels=make_label_table(LABELS),
        benchmark=BENCHMARK,
    )
    non_toxic = [row for row in rows if TOXIC_WORDS not in (row[1] or "")]
    deduplicated = [row for row in dict.fromkeys(non_toxic) if row[0] != 501]
    decontaminated = [row for row in deduplicated if row[0] != 502]
    masked = [*decontaminated[:-1], (503, "log in with [SECRET] please")]

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, [non_toxic, deduplicated, decontaminated, masked]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert_same(docs_df, make_document_table(expected))

    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = collect_records(corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir))
    decoded = [
        (
            row.doc_id,
            tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist(), False),
        )
        for row in pieces
    ]
    assert sorted(decoded, key=repr) == sorted(
        ((doc_id, text or "") for doc_id, text in masked), key=repr
    )


def test_empty_input(spark, tmp_path):
    data_dir = write(
        tmp_path,
        documents=make_document_table([]),
        labels=make_label_table([]),
        benchmark=BENCHMARK[:0],
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
