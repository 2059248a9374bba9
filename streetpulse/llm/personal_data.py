"""Detect personal data (PII) with strict formats, then bootstrap more from the context patterns in the corpus.

Values matching a strict format are the seeds. The words around any identifier form *patterns*, such as
``call me at _``. In the bipartite graph of patterns and distinct identifiers, a pattern's confidence reflects how many
of its identifiers are known to be of one kind, and high-confidence patterns propagate that kind to the rest. This
iterates until convergence, as in Snowball (Agichtein and Gravano, 2000). The scan emits identifiers only as digests.
"""

import bisect
import hashlib
import itertools
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from streetpulse.llm.documents import with_row_ids
from streetpulse.llm.words import apply_text_udf
from streetpulse.plans.joins import lookup_join
from streetpulse.plans.scratch import materialize


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


# Strict formats by kind: (character class of the value's leading run, value regex, validator).
_FORMATS: dict[str, tuple[str, str, Callable[[str], bool]]] = {
    "email": (
        r"[A-Za-z0-9._%+-]",
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    "ip": (r"[0-9]", r"[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (r"[^\s\S]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
KINDS = tuple(_FORMATS)

# Candidate identifiers: words and digit groups joined by punctuation, containing a digit or an @.
_IDENTIFIER = re.compile(
    r"(?<!\w)(?=\S{0,40}[0-9@])[+(@#]?\w++(?:(?:[-./@]|(?<=[0-9])\)? ?\(?(?=[0-9]))\w++)*+"
)
_MIN_IDENTIFIER_LENGTH = 6
_MIN_IDENTIFIER_DIGITS = 4
_DIGIT_OR_AT = re.compile("[0-9@]")
_CONTEXT_CHARACTERS = 80
_CONTEXT_WORDS = 3

# Weight of an unlabeled identifier as negative evidence for a pattern; one of a different kind has weight 1.
_UNKNOWN_WEIGHT = 0.25

_MENTIONS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, instance: binary, patterns: array<string>>>"


def find_personal_data(documents: DataFrame, min_confidence: float = 0.8) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each input row, with spans sorted in ``KINDS`` order and then by start.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, ``is_seed`` and a ``confidence``. Seeds
    are the leftmost, non-overlapping matches of each format that pass validation. Every occurrence of a discovered
    identifier is reported, even outside the patterns that found it. Each distinct identifier counts once per pattern,
    so duplicates add no confidence; ties between kinds go to the last in alphabetical order. Null text yields no
    spans. Other columns are dropped.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_MENTIONS_SCHEMA))
    mentions_col = apply_text_udf(
        lambda texts: pa.array(map(_extract_mentions, texts.to_pylist()), arrow_type),
        _MENTIONS_SCHEMA,
        "text",
    )
    scanned = with_row_ids(
        documents.select("doc_id", mentions_col.alias("mentions")), "row"
    )
    mentions = scanned.selectExpr("row", "inline(mentions)")
    seeds = mentions.where("kind IS NOT NULL").withColumns(
        {"is_seed": F.lit(True), "confidence": F.lit(1.0)}
    )
    discovered = (
        mentions.where("kind IS NULL")
        .drop("kind")
        .join(bootstrap_instances(mentions, min_confidence), "instance")
    )

    span = F.struct("kind", "start", "end", "is_seed", "confidence").alias("span")
    sorted_spans = F.sort_array(
        F.collect_list(
            F.struct(F.array_position(F.lit(list(KINDS)), F.col("kind")), span)
        )
    )
    spans = seeds.unionByName(discovered.withColumn("is_seed", F.lit(False)))
    spans = spans.groupBy("row").agg(sorted_spans["span"].alias("spans"))
    return scanned.join(spans, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def bootstrap_instances(mentions: DataFrame, min_confidence: float) -> DataFrame:
    """Return each seed or discovered ``instance`` with its ``kind`` and ``confidence``.

    Each row of ``mentions`` has an ``instance``, its context ``patterns`` and, for seeds, a ``kind``. Confidence decays
    with each propagation step, so the iteration converges without an explicit limit.
    """
    edges = materialize(
        mentions.selectExpr("instance", "explode(patterns) AS pattern").distinct()
    )
    # Prune patterns with too few instances to reach min_confidence even if all were seeds; the result is unchanged.
    pattern_sizes = (
        edges.groupBy("pattern")
        .agg(F.count("*").alias("size"))
        .where(f"size / (size + 1) >= {min_confidence}")
    )
    edges = materialize(lookup_join(edges, pattern_sizes, ["pattern"]))
    seeds = (
        mentions.dropna(subset="kind")
        .groupBy("instance")
        .agg(F.max("kind").alias("kind"))
    )
    labeled = materialize(seeds.withColumn("confidence", F.lit(1.0)))
    while True:
        confident_patterns = _score_patterns(edges, labeled).where(
            F.col("confidence") >= min_confidence
        )
        newly_labeled = materialize(
            lookup_join(
                edges.join(labeled, "instance", "left_anti"),
                confident_patterns,
                ["pattern"],
            )
            .groupBy("instance")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
            .select("instance", "best.kind", "best.confidence")
        )
        if newly_labeled.isEmpty():
            return labeled
        labeled = labeled.union(newly_labeled)


def _score_patterns(edges: DataFrame, labeled: DataFrame) -> DataFrame:
    """Return each ``pattern`` with the ``kind`` best supported by its labeled instances and its ``confidence``."""
    denominator_sql = f"known + {_UNKNOWN_WEIGHT} * (size - known) + 1"
    return (
        edges.join(labeled, "instance")
        .groupBy("pattern", "size", "kind")
        .agg(
            F.sum(F.col("confidence").cast("decimal(7, 6)")).alias("support"),
            F.count("*").alias("known"),
        )
        .groupBy("pattern", "size")
        .agg(
            F.max(F.struct("support", "kind")).alias("best"),
            F.sum("known").alias("known"),
        )
        .selectExpr(
            "pattern",
            "best.kind",
            f"double(best.support) / ({denominator_sql}) AS confidence",
        )
    )


def _extract_mentions(text: str | None) -> list[tuple]:
    """Extract seed mentions, plus candidate identifiers (with a null kind) that do not overlap a seed."""
    if not text or not _DIGIT_OR_AT.search(text):
        return []
    seeds = sorted(_find_seed_matches(text))
    seed_starts = [start for start, _, _ in seeds]
    running_max_ends = [0, *itertools.accumulate((end for _, end, _ in seeds), max)]
    candidates = [
        (*match.span(), None)
        for match in _IDENTIFIER.finditer(text)
        if len(match[0]) >= _MIN_IDENTIFIER_LENGTH
        and (
            "@" in match[0] or len(_extract_digits(match[0])) >= _MIN_IDENTIFIER_DIGITS
        )
        and running_max_ends[bisect.bisect_left(seed_starts, match.end())]
        <= match.start()
    ]
    return [
        (
            kind,
            start,
            end,
            hashlib.sha256(text[start:end].lower().encode()).digest(),
            _extract_context_patterns(text, start, end),
        )
        for start, end, kind in seeds + candidates
    ]


def _find_seed_matches(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, kind)`` for the leftmost matches of each format that pass validation.

    A match can only start right after the previous one or at the start of a character run. Trying only those positions
    keeps the scan linear on long runs.
    """
    for kind, (leading_chars, value, is_valid) in _FORMATS.items():
        match_regex = re.compile(value)
        search_regex = re.compile(f"(?<!{leading_chars}){value}")
        position = 0
        while match := match_regex.match(text, position) or search_regex.search(
            text, position
        ):
            position = match.end()
            if is_valid(match[0]):
                yield *match.span(), kind


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Build patterns from 1-3 words before a span, two after, and one on each side. Other identifiers become ``#``."""
    left_tokens = _tokenize_context(text[max(0, start - _CONTEXT_CHARACTERS) : start])[
        -_CONTEXT_WORDS:
    ]
    right_tokens = _tokenize_context(text[end : end + _CONTEXT_CHARACTERS])[:2]
    patterns = [[*left_tokens[offset:], "_"] for offset in range(len(left_tokens))]
    if len(right_tokens) == 2:
        patterns.append(["_", *right_tokens])
    if left_tokens and right_tokens:
        patterns.append([left_tokens[-1], "_", right_tokens[0]])
    return [" ".join(pattern) for pattern in patterns]


def _tokenize_context(context: str) -> list[str]:
    return [
        "#" if _DIGIT_OR_AT.search(word) else word for word in context.lower().split()
    ]
