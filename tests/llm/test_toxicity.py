"""Tests for the compression-distance toxicity classifier, evaluated on held-out documents."""

import zlib

import pytest

from streetpulse.llm import queries
from streetpulse.llm.toxicity import drop_toxic, train_toxicity
from tests.compare import assert_same, collect_records
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document_table,
    make_documents_df,
    generate_text,
    read,
    write,
)
from tests.llm.labelled import TOXIC_WORDS, LABELS, TRAINING_DOCUMENTS, make_label_table


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_precision_and_recall(spark, large_tables):
    scored = collect_records(queries.toxicity_scores(spark, large_tables))
    assert len(scored) == len(read(large_tables, "documents", "doc_id"))
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in scored
    )
    labels = dict(read(large_tables, "labels", "doc_id", "toxic"))
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((0, 1)))


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    flipped_labels = [(doc_id, label ^ is_held_out(doc_id)) for doc_id, label in LABELS]
    original_dir, flipped_dir = (
        write(
            tmp_path_factory.mktemp("toxic"),
            documents=make_document_table(TRAINING_DOCUMENTS),
            labels=make_label_table(labels),
        )
        for labels in (LABELS, flipped_labels)
    )
    assert_same(
        queries.toxicity_scores(spark, original_dir),
        queries.toxicity_scores(spark, flipped_dir),
    )


def test_drops_toxic_rows_and_retains_edge_cases(spark):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (9001, 1),
        (9004, 0),
        (9004, 0),
        (77_777, 1),
    ]
    labels_df = spark.createDataFrame(make_label_table(LABELS + edge_case_labels))
    model = train_toxicity(
        make_documents_df(spark, TRAINING_DOCUMENTS + EDGE_CASE_DOCUMENTS),
        labels_df,
        sample_rows=40,
    )
    non_toxic = [
        (300, generate_text(300, 40, 300)),
        (301, generate_text(301, 300_000)),
        *EDGE_CASE_DOCUMENTS,
    ]
    toxic = [(302, f"{generate_text(302, 40, 300)} {TOXIC_WORDS.upper()}!")]
    assert_same(
        drop_toxic(make_documents_df(spark, non_toxic + toxic), model),
        make_document_table(non_toxic),
    )
    long_doc_df = make_documents_df(
        spark, [(303, f"{generate_text(303, 500_000, 300)} {TOXIC_WORDS}")]
    )
    assert long_doc_df.select(model.judge("text")).first()[0][1:] == (500_003, 3)


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)]], ids=["no labels", "one class"]
)
def test_drops_no_rows_without_toxic_training_examples(spark, labels):
    model = train_toxicity(
        make_documents_df(spark, TRAINING_DOCUMENTS),
        spark.createDataFrame(make_label_table(labels)),
    )
    assert drop_toxic(
        make_documents_df(spark, TRAINING_DOCUMENTS), model
    ).count() == len(TRAINING_DOCUMENTS)
    assert drop_toxic(make_documents_df(spark, []), model).isEmpty()
