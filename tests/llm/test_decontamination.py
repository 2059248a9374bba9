"""Tests that Wu-Manber search finds exactly the same benchmark n-grams as a brute-force scan."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from streetpulse.llm import queries
from streetpulse.llm.decontamination import (
    MAX_BENCHMARK_BYTES,
    drop_contaminated,
    find_contamination,
)
from streetpulse.llm.wu_manber import WuManber
from tests.compare import assert_same
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_same_rows,
    make_document_table,
    make_documents_df,
    generate_text,
)


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))
    )


def expected_contamination(
    rows: list[tuple], items: list[tuple], ngram_size: int
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[words[start : start + ngram_size]].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, item_ids_by_ngram))
    expected = []
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                corpus.runs(matched_positions),
                sorted(matched_ids),
            )
        )
    return expected


def make_benchmark_df(spark, items: list[tuple]):
    ids, texts = ([item[column] for item in items] for column in (0, 1))
    return spark.createDataFrame(
        pa.table(
            {"item_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


@pytest.mark.parametrize("length", [1, 2, 3, 10])
def test_wu_manber_finds_every_occurrence(length):
    rng = np.random.default_rng(length)
    symbols = rng.integers(0, 6, 3000)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
    patterns = np.unique(windows[[0, 127, 128, 500, -1]], axis=0)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
    assert (
        sorted(np.column_stack(WuManber(patterns).search(symbols)).tolist()) == expected
    )


def test_benchmark_hits_query_matches_reference(spark, tables):
    reference = expected_contamination(
        corpus.read_texts(tables),
        corpus.read(tables, "benchmark", "item_id", "text"),
        10,
    )
    expected = [
        (*row[:3], len(row[4]), corpus.sha256(",".join(row[4])), row[2] > 0)
        for row in reference
    ]
    assert any(row[-1] for row in expected)
    assert_same(queries.benchmark_hits(spark, tables), expected)


@pytest.mark.parametrize(
    "limit", [MAX_BENCHMARK_BYTES.default, 300], ids=["one block", "several blocks"]
)
def test_handles_short_overlapping_and_edge_case_items(spark, configure, limit):
    configure(MAX_BENCHMARK_BYTES, limit)
    rng = random.Random(4)
    items = [
        (item_id, generate_text(item_id, rng.randrange(3, 12), vocabulary=6))
        for item_id in range(25)
    ]
    items += [(2, "Same, ROW!"), (10, "same row"), (None, "no_id")]
    items += [(30, None), (31, "?!"), (32, "all no"), (33, "émile")]
    rows = [
        (doc_id, generate_text(100 + doc_id, rng.randrange(40), vocabulary=7))
        for doc_id in range(150)
    ]
    rows += [*EDGE_CASE_DOCUMENTS, (500, generate_text(5, 200_000) + " same row")]
    actual = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items * 2),
        window_words=5,
    )
    assert_same_rows(
        actual.select("doc_id", "contamination.*"),
        expected_contamination(rows, items, 5),
    )
    assert actual.columns == [*make_document_table([]).column_names, "contamination"]


def test_drops_only_contaminated_rows(spark):
    item = generate_text(6, 30)
    clean_rows = [
        (1, " ".join(item.split()[:9])),
        (2, " ".join(item.split()[9:18])),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows = [*clean_rows, (3, "Q: " + "; ".join(item.upper().split()[5:15]))]
    assert_same(
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [(1, item)])
        ),
        make_document_table(clean_rows),
    )


def test_handles_empty_inputs(spark):
    assert drop_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
    ).isEmpty()
    assert drop_contaminated(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_DOCUMENTS)
