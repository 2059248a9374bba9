"""Tests for quality counts against a pure-Python reference, and likelihood-ratio scoring on held-out documents."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest
import xxhash

from streetpulse.llm import queries
from streetpulse.llm.quality import fit_quality, score_quality
from tests.compare import assert_same, collect_records
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read,
    read_texts,
)

pytestmark = pytest.mark.usefixtures("without_python_workers")

SPARK_HASH_SEED = 42


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def expected_quality_counts(doc_id: int, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def expected_hash_buckets(text: str | None, num_buckets: int) -> list[int]:
    def hash_long(value: int, seed: int) -> int:
        return xxhash.xxh64_intdigest(value.to_bytes(8, "little"), seed)

    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), SPARK_HASH_SEED)
        for word in split_words(text)
    ]
    bigram_hashes = [
        hash_long(second, hash_long(first, SPARK_HASH_SEED))
        for first, second in pairwise(word_hashes)
    ]
    suffix_hashes = [
        xxhash.xxh64_intdigest(word[-2:].encode(), SPARK_HASH_SEED)
        for word in split_words(text)
    ]
    return [
        hash_value % num_buckets
        for hash_value in word_hashes + bigram_hashes + suffix_hashes
    ]


def test_quality_verdicts_match_reference(spark, tables):
    verdicts = queries.quality_verdicts(spark, tables).toArrow()
    assert_same(
        verdicts.drop_columns(["kept", "score"]),
        [expected_quality_counts(*row) for row in read_texts(tables)],
    )
    assert not any(row.kept and row.base_failed for row in collect_records(verdicts))


def test_counts_and_scores_for_edge_case_repetitive_and_long_texts(spark):
    rows = [
        (doc_id, generate_text(doc_id, doc_id, vocabulary=2 + doc_id % 3))
        for doc_id in range(60)
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (70, "a|b\n\n \n \na|b\na|b \n#\r\n#\r"),
        (71, "la\n" * 100_000),
        (72, generate_text(1, 100_000)),
    ]
    raw, trusted = (
        Counter(b for _, text in corpus for b in expected_hash_buckets(text, 64))
        for corpus in (rows, rows[:30])
    )
    log_ratios = [
        math.log((trusted[b] + 25) / (raw[b] * trusted.total() / raw.total() + 25))
        for b in range(64)
    ]
    expected = []
    for doc_id, text in rows:
        buckets = expected_hash_buckets(text, 64)
        score = sum(round(log_ratios[bucket], 4) for bucket in buckets) / (
            len(buckets) + 50
        )
        counts = expected_quality_counts(doc_id, text)
        expected.append((*counts, not counts[-1] and score >= -0.05, score, "mine"))
    model = fit_quality(
        make_documents_df(spark, rows[:30]),
        make_documents_df(spark, rows),
        bucket_bits=6,
    )
    scored_df = score_quality(make_documents_df(spark, rows), model, min_score=-0.05)
    assert_same(scored_df.select("doc_id", "quality.*", "words"), expected)


def test_separates_low_and_high_quality_held_out_documents(spark, tables):
    labels = dict(read(tables, "labels", "doc_id", "quality"))
    rows = read_texts(tables)
    trusted = [row for row in rows if labels.get(row.doc_id) == 1 and row.doc_id % 3]
    held_out = [row for row in rows if row.doc_id in labels and row.doc_id % 3 == 0]
    scored_df = score_quality(
        make_documents_df(spark, held_out),
        fit_quality(make_documents_df(spark, trusted), make_documents_df(spark, rows)),
    )
    passed = collect_records(
        scored_df.filter("NOT quality.base_failed").select("doc_id", "quality.kept")
    )
    confusion_matrix = Counter((labels[doc_id], is_kept) for doc_id, is_kept in passed)
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]


def test_empty_input_produces_neutral_model(spark):
    model = fit_quality(
        make_documents_df(spark, []),
        make_documents_df(spark, [(1, generate_text(1, 20))]),
        bucket_bits=4,
    )
    assert model == fit_quality(
        make_documents_df(spark, []), make_documents_df(spark, []), bucket_bits=4
    )
    assert set(model.log_ratios) == {0}
    assert score_quality(make_documents_df(spark, []), model).isEmpty()
