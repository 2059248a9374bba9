"""Tests for the Hamming join and near-duplicate detection against a brute-force all-pairs comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from streetpulse.llm import queries
from streetpulse.llm.hamming import MAX_BLOCK_SIZE, MultiIndex
from streetpulse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests import brute
from tests.compare import assert_same
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    make_document_table,
    make_documents_df,
    generate_text,
    read_texts,
)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^ \t-\r]+", ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def expected_near_duplicates(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for row, shingle_set in enumerate(sets):
        for shingle in shingle_set if rows[row][0] is not None else ():
            inverted_index[shingle].append(row)
    candidate_pairs = {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    component_ids = brute.components(range(len(rows)), edges)
    doc_ids_by_component = defaultdict(list)
    for row, (doc_id, _) in enumerate(rows):
        doc_ids_by_component[component_ids[row]].append(doc_id)
    min_ids = [
        min(doc_ids_by_component[component_ids[row]]) for row in range(len(rows))
    ]
    return [
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, sets, min_ids)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("index", "block"),
    [
        (MultiIndex(3, 4, 0), 1024),
        (MultiIndex(2, 7, 1), 4),
        (MultiIndex(2, 7, 2), 1024),
    ],
)
def test_hamming_join_clusters_signatures_within_max_distance(
    spark, configure, index, block
):
    configure(MAX_BLOCK_SIZE, block)
    alphabet = np.array([0, 255, 128, 7, 9], np.uint8)[
        : 3 + 2 * (index.chunk_errors == 2)
    ]
    signatures = np.random.default_rng(8).choice(alphabet, (500, index.symbols))
    edges = np.argwhere(
        np.triu(
            (signatures[:, None] != signatures).sum(axis=2) <= index.max_distance, 1
        )
    ).tolist()
    expected = brute.components({node for edge in edges for node in edge}, edges)
    assert len(set(expected.values())) > 20
    nodes = pa.table(
        {
            "node": range(500),
            "rank": [0] * 500,
            "signature": [row.tobytes() for row in signatures],
        }
    )
    assert_same(index.neighbourhoods(spark.createDataFrame(nodes)), expected.items())


def test_near_duplicates_query_matches_reference(spark, tables):
    assert_same(
        queries.near_duplicates(spark, tables),
        expected_near_duplicates(read_texts(tables)),
    )


@pytest.mark.parametrize(
    "block", [MAX_BLOCK_SIZE.default, 16], ids=["whole groups", "crowds in tiles"]
)
def test_handles_large_clusters_chains_threshold_pairs_and_edge_cases(
    spark, configure, without_broadcasts, block
):
    configure(MAX_BLOCK_SIZE, block)
    rng = random.Random(9)
    large_cluster = [
        apply_random_edits(generate_text(1, 200), rng.randrange(1, 5), rng)
        for _ in range(90)
    ]
    chain = [generate_text(2, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    threshold_texts = [
        generate_text(3, 104),
        generate_text(3, 89),
        generate_text(4, 104),
        generate_text(4, 88),
    ]
    short_texts = [
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        *["many copies"] * 40,
    ]
    long_texts = [generate_text(5, 60_000), generate_text(5, 59_000)]
    texts = large_cluster + chain + threshold_texts + short_texts + long_texts
    rows = [
        *zip(rng.sample(range(-50, 900), len(texts)), texts),
        *EDGE_CASE_DOCUMENTS,
        (None, "many copies"),
    ]
    assert_same(
        find_near_duplicates(make_documents_df(spark, rows), min_percent=85),
        expected_near_duplicates(rows),
    )


def test_keeps_one_row_per_cluster(spark):
    expected = [
        (1, generate_text(1, 100)),
        (4, generate_text(2, 100)),
        *dict.fromkeys(EDGE_CASE_DOCUMENTS),
    ]
    duplicates = [
        (1, generate_text(1, 100)),
        (2, generate_text(1, 100)),
        (3, generate_text(1, 99)),
        (3, generate_text(1, 99)),
        EDGE_CASE_DOCUMENTS[3],
    ]
    duplicates += [(5, generate_text(2, 82))]
    assert_same(
        drop_near_duplicates(make_documents_df(spark, expected + duplicates)),
        make_document_table(expected),
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
