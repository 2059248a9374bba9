"""Judging the quality of texts by simple counts and by a hashed n-gram likelihood ratio, in built-in functions alone.

Words are runs of anything but ASCII white space. Their case and punctuation stay, because junk shows in both. The
ratio compares two multinomials over hashed n-grams, one of trusted text and one of the raw corpus (Xie and others,
"Data Selection for Language Models via Importance Resampling", 2023). The n-grams are the words, the pairs of words,
and each word's last two characters, by which junk is known even where all its words are new.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetpulse.functions.expressions import let_sql, once, named_struct_sql

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_WINDOW_WORDS = 5
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), r'{_WORD_PATTERN}', 0)"
_SYMBOL_PATTERN = "[#*$%&|<>]"

# Log ratios are whole numbers of these units, so that their sums do not depend on the order of addition.
_UNITS_PER_NAT = 10_000

# A score is the mean over this many n-grams more than the text has, so that a few odd words reject no short text.
_NEUTRAL_GRAMS = 50
_PSEUDO_COUNT = 25


@dataclass(frozen=True)
class QualityModel:
    """For each bucket of n-grams, the log of its probability in trusted text over that in the raw corpus."""

    log_ratios: tuple[int, ...]


def fit_quality(
    trusted: DataFrame, raw: DataFrame, bucket_bits: int = 14
) -> QualityModel:
    """Count every n-gram of every ``text`` of both tables. Tasks pre-aggregate, and only the buckets are collected.

    Both multinomials are smoothed alike at the size of the trusted text, so buckets that it says little about get
    ratios near 0. Without trusted text, all ratios are 0.
    """
    buckets = 2**bucket_bits
    in_trusted = _count_ngrams_by_bucket(trusted, buckets)
    in_raw = _count_ngrams_by_bucket(raw, buckets)
    scale = sum(in_trusted.values()) / max(sum(in_raw.values()), 1)
    ratios = (
        (in_trusted.get(bucket, 0) + _PSEUDO_COUNT)
        / (in_raw.get(bucket, 0) * scale + _PSEUDO_COUNT)
        for bucket in range(buckets)
    )
    return QualityModel(
        tuple(round(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios)
    )


def score_quality(
    documents: DataFrame, model: QualityModel, min_score: float = -0.2
) -> DataFrame:
    """Add the struct ``quality`` to every row, replacing a column of that name. Nothing is shuffled.

    It counts ``n_words``, their ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line) and ``n_repeat_words`` (words in any five-word window that the text holds twice). ``base_failed`` is true
    for fewer than ten words or over 20% repeated ones. ``score`` is the mean log ratio of the n-grams in nats, and a
    text is ``kept`` if it has not failed and scores at least ``min_score``. Null is empty: it scores 0 and fails.
    """
    mask = f"{len(model.log_ratios) - 1}L"
    bindings = {
        "ratios": f"cast(split('{','.join(map(str, model.log_ratios))}', ',') AS array<bigint>)",
        "lines": rf"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE r'{_WORD_PATTERN}')",
        "words": _WORDS_SQL,
        "n": "size(words)",
        "hashes": "transform(words, word -> xxhash64(word))",
        "total": f"""if(n = 0, 0L, aggregate(sequence(0, n - 1), 0L, (so_far, i) -> so_far
            + ratios[hashes[i] & {mask}]
            + ratios[xxhash64(substr(words[i], -2)) & {mask}]
            + if(i = 0, 0L, ratios[xxhash64(hashes[i - 1], hashes[i]) & {mask}])))""",
        "score": f"total / {_UNITS_PER_NAT} / (3L * n - 1 + {_NEUTRAL_GRAMS})",
        "repeated": f"if(n > {_WINDOW_WORDS}, {_repeated_words_sql()}, 0L)",
        "failed": f"n < {MIN_WORDS} OR 100 * repeated > {MAX_REPEAT_PERCENT}L * n",
    }
    quality = named_struct_sql(
        n_words="bigint(n)",
        word_chars="bigint(length(concat_ws('', words)))",
        n_symbols=f"bigint(regexp_count(coalesce(text, ''), '{_SYMBOL_PATTERN}'))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words="repeated",
        base_failed="failed",
        kept=f"NOT failed AND score >= double({min_score})",
        score="score",
    )
    return documents.withColumn("quality", once(F.expr(let_sql(bindings, quality))))


def _count_ngrams_by_bucket(documents: DataFrame, buckets: int) -> dict[int, int]:
    """Counts the n-grams of ``judge_quality`` from one row per word, which unlike a lambda runs as generated code."""
    pair = "if(following IS NULL, NULL, xxhash64(xxhash64(word), xxhash64(following)))"
    counts = (
        documents.select(once(F.expr(_WORDS_SQL)).alias("words"))
        .selectExpr(
            "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, following)"
        )
        .selectExpr(
            f"stack(3, xxhash64(word), {pair}, xxhash64(substr(word, -2))) AS gram"
        )
        .dropna()
        .groupBy(F.col("gram").bitwiseAND(buckets - 1))
        .count()
    )
    return dict(counts.collect())


def _repeated_words_sql() -> str:
    """Counts the ``words`` in repeated windows in O(n log n), from their number ``n`` and their ``hashes``.

    Each window becomes one number, with its hash in the high bits and its start in the low ones. Sorting those puts
    equal windows side by side, where their words are compared.
    """
    window_hash = (
        f"xxhash64({', '.join(f'hashes[i + {step}]' for step in range(_WINDOW_WORDS))})"
    )
    here = "int(windows[i] & low_bits)"
    before = "int(windows[i - 1] & low_bits)"
    bindings = {
        "low_bits": "shiftleft(1L, length(bin(n))) - 1",
        "windows": f"sort_array(transform(sequence(0, n - {_WINDOW_WORDS}), i -> {window_hash} & ~low_bits | i))",
        "repeats": f"""filter(sequence(1, n - {_WINDOW_WORDS}),
            i -> (windows[i] | low_bits) = (windows[i - 1] | low_bits)
                AND slice(words, {here} + 1, {_WINDOW_WORDS}) = slice(words, {before} + 1, {_WINDOW_WORDS}))""",
        "starts": f"sort_array(flatten(transform(repeats, i -> array({here}, {before}))))",
        "new_words": f"transform(starts, (start, i) -> least({_WINDOW_WORDS}, start - get(starts, i - 1)))",
    }
    return let_sql(
        bindings, "aggregate(new_words, 0L, (so_far, more) -> so_far + more)"
    )
