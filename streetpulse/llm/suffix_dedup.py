"""Remove repeated passages using a sparse, word-level suffix array.

Words are split on ASCII whitespace and compared exactly. A *window* is a sequence of ``min_words`` consecutive words.
Its *anchor* is its minimiser: the n-gram of ``anchor_words`` words with the smallest hash. Identical windows have the
same anchor at the same offset, so only suffixes that start at an anchor need to be indexed, about one in sixteen.

Suffixes with a duplicated anchor are truncated on both sides to the words their windows cover. They are then sorted,
and adjacent suffixes are compared to find how far each match extends to the right and to the left. This finds every
repeated window exactly, barring collisions in the 64-bit anchor hashes or the 32-bit word hashes.

To handle skew, the suffixes of a frequent anchor are salted into slices that are matched independently. Only the first
occurrence of a window in each slice is then compared across slices, so no task has to hold an entire hot key.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetpulse.llm.documents import document_key
from streetpulse.llm.words import (
    NOT_SPACE,
    WORD_SPANS_SCHEMA,
    Words,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    to_struct_array,
    to_utf8_buffer,
)
from streetpulse.plans.arrays import align_batches_to_groups
from streetpulse.plans.joins import lookup_join
from streetpulse.plans.scratch import materialize
from streetpulse.plans.sizes import repartition_by_keys
from streetpulse.settings import Setting

# Target number of suffixes per slice when salting an anchor.
SUFFIXES_PER_SLICE = Setting("spark.streetpulse.llm.sliceSuffixes", 512)

_WORD_BYTES = 4
_ANCHORS_SCHEMA = "array<struct<anchor: bigint, position: int>>"
_SUFFIXES_SCHEMA = "array<struct<anchor: bigint, position: int, slice: int, left: binary, right: binary>>"
_MATCH_EXTENT_COLUMNS = ("repeated_from", "repeated_to", "later_from", "later_to")
_RESULT_SCHEMA = f"""struct<n_words: bigint, n_repeated_words: bigint, n_removed_words: bigint,
    repeated_spans: {WORD_SPANS_SCHEMA}, removed_spans: {WORD_SPANS_SCHEMA}, text: string>"""


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, anchor_words: int = 20
) -> DataFrame:
    """Deduplicate passages across the corpus, keeping only the first occurrence of each.

    Returns one row per input row with ``doc_id``, the deduplicated ``text``, and the spans and counts described below.
    Other input columns are dropped.

    ``repeated_spans`` are the word ranges (zero-based, end-exclusive) covered by any passage of at least ``min_words``
    words that occurs more than once, including within a single document. ``removed_spans`` are those that also have an
    earlier occurrence, ordered by id (nulls first) and then by position. They are removed along with their trailing
    whitespace. ``n_words``, ``n_repeated_words`` and ``n_removed_words`` are the corresponding word counts.

    A null text has no words and stays null. Rows with the same id and text count as repeats of each other, but neither
    is treated as the earlier occurrence.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError(
            "an anchor needs at least one word, and no more than a passage has"
        )
    window_params = {"anchor_words": anchor_words, "slack": min_words - anchor_words}
    texts = documents.select(document_key(), "text")

    anchors_col = apply_text_udf(
        functools.partial(_extract_anchors, **window_params), _ANCHORS_SCHEMA, "text"
    )
    anchors = materialize(
        texts.select("document", anchors_col.alias("found")).selectExpr(
            "document", "inline(found)"
        )
    )
    num_slices = F.ceil(
        F.col("count") / SUFFIXES_PER_SLICE.get(documents.sparkSession)
    ).alias("slices")
    duplicate_anchors = (
        anchors.groupBy("anchor")
        .count()
        .filter("count > 1")
        .select("anchor", num_slices)
    )
    slice_id_expr = (
        "if(slices = 1, 0, 1 + int(pmod(xxhash64(document, position), slices)))"
    )
    candidates = (
        lookup_join(anchors, duplicate_anchors, ["anchor"])
        .groupBy("document")
        .agg(
            F.expr(
                f"sort_array(collect_set(struct(position, {slice_id_expr} AS slice))) AS wanted"
            )
        )
    )
    # The remaining steps form a single plan, so both joins with the texts reuse the same shuffle.
    suffixes_col = apply_text_udf(
        functools.partial(_extract_suffixes, **window_params),
        _SUFFIXES_SCHEMA,
        "text",
        "wanted",
    )
    suffixes = (
        texts.join(candidates, "document")
        .select("document", suffixes_col.alias("cut"))
        .selectExpr("document", "inline(cut)")
    )
    matches = _resolve_cross_slice_matches(
        _match_sorted_suffixes(suffixes, window_params["slack"])
    )

    def build_spans_expr(prefix: str) -> str:
        span = f"struct(bigint(position - {prefix}_from) AS start, bigint(position - {prefix}_to + {min_words}) AS end)"
        return f"collect_set(if({prefix}_from IS NULL, NULL, {span})) AS {prefix}"

    document_spans = matches.groupBy("document").agg(
        F.expr(build_spans_expr("repeated")), F.expr(build_spans_expr("later"))
    )
    return (
        texts.join(document_spans, "document", "left")
        .select(
            "document.doc_id",
            apply_text_udf(
                _remove_duplicate_spans, _RESULT_SCHEMA, "text", "repeated", "later"
            ).alias("result"),
        )
        .select("doc_id", "result.*")
    )


def _match_sorted_suffixes(suffixes: DataFrame, slack: int) -> DataFrame:
    """Find the suffixes that have a window repeated within their slice.

    Returns their ``document``, ``position`` and ``_MATCH_EXTENT_COLUMNS``. The extents give how many words before the
    anchor the first and last repeated windows start, and likewise for windows with an earlier occurrence (null if there
    are none). For anchors with multiple slices, the first occurrence of each window in a slice emits an extra row with
    the ``window`` hash and the extents it would have as a later occurrence.
    """

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "group"):
            yield from _extend_matches(batch, slack)

    partitioned = repartition_by_keys(
        suffixes, F.xxhash64("anchor", "slice")
    ).withColumn("group", F.xxhash64("anchor", "slice"))
    output_template = suffixes.selectExpr(
        "document",
        "position",
        "bigint(NULL) window",
        *(f"int(NULL) {n}" for n in _MATCH_EXTENT_COLUMNS),
    )
    return partitioned.sortWithinPartitions("group", "document", "position").mapInArrow(
        match_partition, output_template.schema
    )


def _resolve_cross_slice_matches(matches: DataFrame) -> DataFrame:
    """Resolve rows that have a ``window`` hash against the other slices, passing all other rows through.

    Such a row is kept only if another slice has the same window, and is marked as later unless it is the earliest.
    """
    location = F.struct("document", "position")
    is_resolved = F.col("window").isNull()
    window_spec = Window.partitionBy(F.coalesce("window", F.xxhash64("document")))
    is_later = is_resolved | (
        location > F.min(F.when(~is_resolved, location)).over(window_spec)
    )
    return matches.withColumns(
        {
            "later_from": F.when(is_later, F.col("later_from")),
            "stands": is_resolved | (F.count("*").over(window_spec) > 1),
        }
    ).filter("stands")


def _extend_matches(suffixes: pa.RecordBatch, slack: int) -> Iterator[pa.RecordBatch]:
    """Extend anchor matches in both directions to find repeated windows.

    Two suffixes share the window starting ``offset`` words before the anchor if they match for ``offset`` words to the
    left and ``slack - offset`` words to the right.
    """
    left = _Side.of(suffixes, "left", slack)
    right = _Side.of(suffixes, "right", slack)
    doc_id, version = (
        field.fill_null(-(2**63)).to_numpy() for field in suffixes["document"].flatten()
    )
    location_rank = lengths_to_offsets(
        np.diff([doc_id, version, suffixes["position"].to_numpy()]).any(axis=0)
    )
    is_repeated, is_later, is_first = np.zeros((3, len(suffixes), slack + 1), bool)
    for offset in range(slack + 1):
        rows = np.flatnonzero(
            (left.counts >= offset) & (right.counts >= slack - offset)
        )
        windows = np.unique_all(
            left.runs(offset)[rows] << 32 | right.runs(slack - offset)[rows]
        )
        is_repeated[rows, offset] = windows.counts[windows.inverse_indices] > 1
        is_later[rows, offset] = (
            location_rank[rows[windows.indices]][windows.inverse_indices]
            < location_rank[rows]
        )
        is_first[rows[windows.indices], offset] = True

    def build_batch(
        rows: np.ndarray, window_hashes: pa.Array, extents: list[pa.Array]
    ) -> pa.RecordBatch:
        locations = {
            name: suffixes[name].take(rows) for name in ("document", "position")
        }
        return pa.record_batch(
            {
                **locations,
                "window": window_hashes,
                **dict(zip(_MATCH_EXTENT_COLUMNS, extents)),
            }
        )

    rows = np.flatnonzero(is_repeated.any(axis=1))
    extents = [
        pa.array(offset, pa.int32(), mask=~flags.any(axis=1))
        for flags in (is_repeated[rows], is_later[rows])
        for offset in (slack - flags[:, ::-1].argmax(axis=1), flags.argmax(axis=1))
    ]
    yield build_batch(rows, pa.nulls(len(rows), pa.int64()), extents)

    rows, offset = np.nonzero(is_first & (suffixes["slice"].to_numpy() > 0)[:, None])
    if rows.size:
        words = np.concatenate([left.words[:, slack - 1 :: -1], right.words], axis=1)
        weights = [
            xxhash.xxh3_64_intdigest(b"", seed=column) | 1
            for column in range(words.shape[1])
        ]
        prefix_sums = np.pad(
            np.cumsum(words * np.array(weights, np.uint64), axis=1), ((0, 0), (1, 0))
        ).view(np.int64)
        hashes = (
            suffixes["anchor"].to_numpy()[rows]
            + prefix_sums[rows, 2 * slack - offset]
            - prefix_sums[rows, slack - offset]
        )
        yield build_batch(
            rows,
            pa.array(hashes),
            [pa.array(offset, pa.int32())] * len(_MATCH_EXTENT_COLUMNS),
        )


class _Side(NamedTuple):
    """The left or right context of each anchor.

    ``words`` holds the context words, nearest first and zero-padded, and ``counts`` holds the unpadded lengths.
    ``places`` holds each row's rank once every slice is sorted by those words. ``matching`` is the longest common
    prefix (LCP) array: the number of words each rank shares with the previous one, or -1 at the start of a slice.
    """

    words: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    matching: np.ndarray

    @classmethod
    def of(cls, suffixes: pa.RecordBatch, side: str, slack: int) -> "_Side":
        data, offsets = to_utf8_buffer(suffixes[side])
        counts = np.diff(offsets) // _WORD_BYTES
        words = np.zeros((len(suffixes), slack + 1), np.uint32)
        words[np.arange(slack + 1) < counts[:, None]] = np.frombuffer(data, np.uint32)
        order = pc.sort_indices(
            suffixes, [("group", "ascending"), (side, "ascending")]
        ).to_numpy()
        sorted_words = words[order]
        groups = suffixes["group"].to_numpy()[order]
        lcp = (
            (sorted_words[1:] != sorted_words[:-1]) | (sorted_words[1:] == 0)
        ).argmax(axis=1)
        return cls(
            words,
            counts,
            np.argsort(order),
            np.append(-1, np.where(groups[1:] == groups[:-1], lcp, -1)),
        )

    def runs(self, length: int) -> np.ndarray:
        """Return a run id per row, shared only by rows in the same slice whose first ``length`` words match."""
        return np.cumsum(self.matching < length)[self.places]


def _find_minimisers(
    words: Words, hashes: np.ndarray, anchor_words: int, slack: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor's position and hash, and the start positions of the first and last windows it anchors."""
    ngram_hashes = words.gram_hashes(hashes, anchor_words)
    # Pack the position into the low bits so the sliding minimum also gives the argmin. Its width doubles each step.
    sliding_min = ngram_hashes << np.uint64(32) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    lookahead = 0
    while step := min(lookahead + 1, slack - lookahead):
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        lookahead += step
    starts = np.flatnonzero(words.remaining() >= anchor_words + slack)
    anchor_positions = sliding_min[starts].astype(np.uint32).astype(np.int64)
    first, last = (
        np.flatnonzero(np.diff(anchor_positions, **{side: -1}))
        for side in ("prepend", "append")
    )
    return (
        anchor_positions[first],
        ngram_hashes[anchor_positions[first]].view(np.int64),
        starts[first],
        starts[last],
    )


def _extract_anchors(texts: pa.Array, anchor_words: int, slack: int) -> pa.Array:
    words = Words.of(texts, NOT_SPACE, lower=False)
    positions, anchors, _, _ = _find_minimisers(
        words, words.hashes(), anchor_words, slack
    )
    return _group_by_text(words, positions, anchors)


def _extract_suffixes(
    texts: pa.Array, wanted: pa.Array, anchor_words: int, slack: int
) -> pa.Array:
    """Extract the suffixes at the ``wanted`` positions with their ``left`` and ``right`` context, nearest word first."""
    words = Words.of(texts, NOT_SPACE, lower=False)
    hashes = words.hashes()
    minimisers = _find_minimisers(words, hashes, anchor_words, slack)
    text_offsets = np.repeat(words.first[:-1], pc.list_value_length(wanted).to_numpy())
    relative_positions, slice_ids = wanted.flatten().flatten()
    indices = np.searchsorted(
        minimisers[0], text_offsets + relative_positions.to_numpy()
    )
    positions, anchors, first_starts, last_starts = (
        values[indices] for values in minimisers
    )
    word_codes = np.maximum(hashes.astype(np.uint32), 1)
    left_lengths = positions - first_starts
    right_lengths = slack - (positions - last_starts)
    left = word_codes[::-1][concat_ranges(len(word_codes) - positions, left_lengths)]
    right = word_codes[concat_ranges(positions + anchor_words, right_lengths)]
    return _group_by_text(
        words,
        positions,
        anchors,
        slice=slice_ids,
        left=to_binary_array(left, _WORD_BYTES * lengths_to_offsets(left_lengths)).cast(
            pa.binary()
        ),
        right=to_binary_array(
            right, _WORD_BYTES * lengths_to_offsets(right_lengths)
        ).cast(pa.binary()),
    )


def _group_by_text(
    words: Words, positions: np.ndarray, anchors: np.ndarray, **extra_fields: pa.Array
) -> pa.Array:
    rows = words.text_of(positions)
    records = to_struct_array(
        anchor=anchors,
        position=(positions - words.first[rows]).astype(np.int32),
        **extra_fields,
    )
    return to_list_array(rows, records, len(words.counts))


def _remove_duplicate_spans(
    texts: pa.Array, repeated_spans: pa.Array, later_spans: pa.Array
) -> pa.Array:
    words = Words.of(texts, NOT_SPACE, lower=False)
    is_repeated = words.inside(repeated_spans)
    is_removed = words.inside(later_spans)
    starts, ends = words.runs(is_removed)
    rows = words.text_of(starts)
    data, offsets = to_utf8_buffer(texts)

    # Word offsets include one separator after each text, so subtract the row index to get offsets into the buffer.
    word_starts = np.append(words.edges[::2], len(words.data))
    removal_starts = word_starts[starts] - rows
    removal_ends = np.minimum(word_starts[ends] - rows, offsets[rows + 1])
    retained_data = b"".join(
        data[start:end]
        for start, end in zip([0, *removal_ends], [*removal_starts, len(data)])
    )
    n_removed_bytes = np.bincount(
        rows, removal_ends - removal_starts, len(texts)
    ).astype(np.int64)
    return to_struct_array(
        n_words=words.counts,
        n_repeated_words=words.count_marked(is_repeated),
        n_removed_words=words.count_marked(is_removed),
        repeated_spans=words.spans(is_repeated),
        removed_spans=words.spans(is_removed),
        text=pc.if_else(
            texts.is_valid(),
            to_binary_array(
                retained_data, offsets - lengths_to_offsets(n_removed_bytes)
            ).cast(pa.string()),
            None,
        ),
    )
