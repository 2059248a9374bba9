"""Tests for tokenization, chunking and sequence packing: lossless round trips and packing efficiency."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from streetpulse.llm import queries
from streetpulse.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from streetpulse.llm.tokens import Encoder, tokenize_and_split
from tests.compare import assert_same, collect_records
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document_table,
    make_documents_df,
    generate_text,
    read_texts,
    tokenizer_file,
    write,
)


def expected_token_ids(
    texts: list, name: str = queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sequence_lengths(packed: list, capacity: int) -> list[list[int]]:
    """Return the piece lengths per sequence, asserting that pieces are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert (
            piece.offset == sum(sequences[piece.sequence_id]) <= capacity - piece.length
        )
        sequences[piece.sequence_id].append(piece.length)
    return sorted(map(sorted, sequences.values()))


def expected_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        available = capacity - sum(current_bin[:-1])
        pairs = [
            (a + b, a, b)
            for a, b in combinations(remaining, 2)
            if current_bin[-1] < a + b <= available
        ]
        if pairs and len(current_bin) > 1:
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            for length in max(pairs)[1:]:
                current_bin.append(length)
                remaining.remove(length)
        bins.append(sorted(current_bin))
    return sorted(bins)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    rng = random.Random(2)
    parts = [
        *"   \n\n\t\r'sda1.éя中\U0001f600\u00a0\u2003\x85\x1c\x00",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5000)),
    ]
    texts.insert(100, generate_text(1, 120_000, vocabulary=10**6))
    encoded = Encoder(Path(tokenizer_file(name)).read_text()).encode(pa.array(texts))
    actual = [
        part.tolist()
        for _, ids, offsets in encoded
        for part in np.split(ids, offsets[1:-1])
    ]
    assert actual == expected_token_ids(texts, name)


def test_packs_all_tokens_with_little_unused_capacity(spark, tmp_path, small_tables):
    boundary_docs = [(6000 + size, " a" * size) for size in (1022, 1023, 1024, 2047)]
    rows = [
        *read_texts(small_tables),
        *EDGE_CASE_DOCUMENTS,
        *boundary_docs,
        (5000, generate_text(1, 60_000)),
    ]
    expected = []
    for (doc_id, _), ids in zip(rows, expected_token_ids([text for _, text in rows])):
        ids = np.array([*ids, 2], "<u4")
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(0, end - 1024)
            expected.append(
                (doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed = queries.packed_pieces(
        spark, write(tmp_path, documents=make_document_table(rows))
    ).toArrow()
    assert_same(packed.drop_columns(["sequence_id", "offset"]), expected)
    assert (
        len(sequence_lengths(collect_records(packed), 1024))
        <= 1.02 * sum(piece[3] for piece in expected) / 1024
    )


def test_best_two_fit_saves_a_bin_by_swapping_smallest_item_for_a_pair():
    assert list(best_two_fit({4: 2, 3: 4}, 10)) == [([4, 3, 3], 2)]


@pytest.mark.parametrize("seed", range(5))
def test_histogram_plan_matches_per_item_packing(seed):
    lengths = random.Random(seed).choices(range(3 + seed, 30), k=120)
    planned = [
        sorted(pattern)
        for pattern, num_bins in best_two_fit(Counter(lengths), 50)
        for _ in range(num_bins)
    ]
    assert sorted(planned) == expected_packing(lengths, 50)


def test_plan_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**9 + length**3 for length in range(1, 1024)}
    plan = list(best_two_fit(histogram, 1024))
    assert len(plan) < 4096
    assert sum(len(pattern) * num_bins for pattern, num_bins in plan) == sum(
        histogram.values()
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_packing_is_partition_independent_and_preserves_other_columns(
    spark, without_broadcasts, partitions
):
    lengths = [*random.Random(3).choices(range(1, 51), k=80), *[7] * 60]
    rows = [
        (length, "mine", "mine", "mine", "old") for length in [*lengths, None, 0, 51]
    ]
    pieces_df = spark.createDataFrame(
        rows, "length int, rank string, lane string, piece string, offset string"
    )
    packed = collect_records(pack_pieces(pieces_df.repartition(partitions), 50))
    assert {piece[1:4] for piece in packed} == {("mine", "mine", "mine")}
    assert {piece.length for piece in packed if piece.sequence_id is None} == {
        None,
        0,
        51,
    }
    assert sequence_lengths(
        [piece for piece in packed if piece.offset is not None], 50
    ) == expected_packing(lengths, 50)


def test_assembled_sequences_round_trip_document_tokens(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id % 9)) for doc_id in range(40)]
    restored = {}
    pieces_df = tokenize_and_split(
        make_documents_df(spark, rows), tokenizer_file(), 64, end_id=50256
    )
    for sequence in collect_records(assemble_sequences(pack_pieces(pieces_df, 64))):
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == sequence.length <= 64
        restored |= dict(zip(sequence.doc_ids, np.split(ids, sequence.offsets[1:])))
    expected = expected_token_ids([f"{text}<|endoftext|>" for _, text in rows])
    assert [restored[doc_id].tolist() for doc_id, _ in rows] == expected


def test_empty_input(spark):
    assert not collect_records(
        pack_pieces(queries.build_token_pieces(make_documents_df(spark, [])), 1024)
    )
