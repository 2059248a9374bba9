"""Tests that sparse suffix array deduplication exactly matches a brute-force comparison of all word windows."""

import random
import re
from collections import defaultdict

import pytest

from streetpulse.llm import queries
from streetpulse.llm.suffix_dedup import SUFFIXES_PER_SLICE, remove_repeated_passages
from tests.compare import collect_records
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_same_rows,
    make_documents_df,
    generate_text,
    runs,
    read_texts,
)


def expected_suffix_dedup(rows: list[tuple], min_words: int) -> list[tuple]:
    words = [
        list(re.finditer(r"([^ \t-\r]+)[ \t-\r]*", text or "")) for _, text in rows
    ]
    occurrences = defaultdict(list)
    for row_index, (doc_id, _) in enumerate(rows):
        tokens = [word[1] for word in words[row_index]]
        for start in range(len(tokens) - min_words + 1):
            location = (-1 if doc_id is None else doc_id, start)
            occurrences[" ".join(tokens[start : start + min_words])].append(
                (location, row_index)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for duplicates in (group for group in occurrences.values() if len(group) > 1):
        first_location = min(duplicates)[0]
        for location, row_index in duplicates:
            window = range(location[1], location[1] + min_words)
            repeated[row_index].update(window)
            removed[row_index].update(window if location > first_location else ())
    expected = []
    for row_index, (doc_id, text) in enumerate(rows):
        if words[row_index]:
            retained = (
                word[0]
                for position, word in enumerate(words[row_index])
                if position not in removed[row_index]
            )
            text = text[: words[row_index][0].start()] + "".join(retained)
        counts = (
            len(words[row_index]),
            len(repeated[row_index]),
            len(removed[row_index]),
        )
        expected.append(
            (doc_id, *counts, runs(repeated[row_index]), runs(removed[row_index]), text)
        )
    return expected


def test_repeated_passages_match_reference(spark, tables):
    expected = expected_suffix_dedup(read_texts(tables), 50)
    assert 50 < sum(row[3] > 0 for row in expected) < 500
    assert_same_rows(queries.repeated_passages(spark, tables), expected)


@pytest.mark.parametrize("crowd", [SUFFIXES_PER_SLICE.default, 20, 1])
def test_dense_duplicates_and_edge_cases_across_slice_sizes(
    spark, configure, without_broadcasts, crowd
):
    configure(SUFFIXES_PER_SLICE, crowd)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(doc_id, rng.randrange(60), vocabulary=3))
        for doc_id in rng.sample(range(900), 150)
    ]
    rows += [
        (950, "la " * 40),
        (951, generate_text(1, 9)),
        (951, generate_text(1, 9)),
        (None, generate_text(2, 9)),
    ]
    rows += [(952, f" é {generate_text(2, 9)}\n"), *EDGE_CASE_DOCUMENTS]
    actual_df = remove_repeated_passages(
        make_documents_df(spark, rows), min_words=9, anchor_words=3
    )
    assert_same_rows(actual_df, expected_suffix_dedup(rows, 9))


def test_applies_fifty_word_threshold_in_long_document(spark):
    at_threshold = generate_text(1, 50)
    below_threshold = generate_text(2, 49)
    rows = [
        (1, f"{at_threshold} x {below_threshold}"),
        (2, f"{generate_text(3, 400_000)} y {below_threshold} z {at_threshold} end"),
    ]
    first, second = sorted(
        collect_records(remove_repeated_passages(make_documents_df(spark, rows)))
    )
    assert (first.n_repeated_words, first.text) == (50, rows[0][1])
    assert second.removed_spans == [{"start": 400_051, "end": 400_101}]
    assert second.text == rows[1][1].replace(f"{at_threshold} ", "")


def test_text_column_is_shuffled_once(
    spark, configure, without_broadcasts, small_tables
):
    configure("spark.sql.adaptive.enabled", "false")
    df = remove_repeated_passages(
        spark.read.parquet(f"{small_tables}/documents.parquet")
    )
    assert re.search(
        r"ReusedExchange \[document#\d+, text#",
        df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_empty_input(spark, rows):
    assert_same_rows(
        remove_repeated_passages(make_documents_df(spark, rows)),
        expected_suffix_dedup(rows, 50),
    )
