"""Detect benchmark contamination in documents using word-level Wu-Manber search.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A *window* is an n-gram of
``window_words`` words from a benchmark item, or the entire item if it is shorter. A document word is a *hit* if it
falls within any occurrence of a window. Matches are verified word by word, so there are no false positives.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.llm.documents import join_by_document, document_key, prepare_join_side
from streetpulse.llm.words import (
    ALPHANUMERIC,
    WORD_SPANS_SCHEMA,
    Words,
    ranges_to_mask,
    to_list_array,
    apply_text_udf,
    concat_ranges,
    to_struct_array,
)
from streetpulse.llm.wu_manber import WuManber
from streetpulse.plans.scratch import materialize
from streetpulse.plans.sharing import broadcast_object
from streetpulse.settings import Setting

# Maximum bytes of benchmark text per broadcast search index, excluding its largest item.
MAX_BENCHMARK_BYTES = Setting(
    "spark.streetpulse.llm.maxBenchmarkBytes", 8 * 1024 * 1024
)

_CONTAMINATION_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, spans: {WORD_SPANS_SCHEMA}, item_ids: array<string>>"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Add a ``contamination`` struct column, replacing any existing column of that name.

    The struct holds ``n_words``, ``n_hit``, the matched word ``spans`` and the matched ``item_ids``, sorted as strings.
    ``benchmark`` has ``item_id`` and ``text`` columns. Rows sharing an id form one item, and a null id is treated as
    an empty string. Null text has no words in either input. Documents are not shuffled if the benchmark fits in one
    broadcast. A larger benchmark is split into blocks, with one document scan per block and the same result.
    """
    items = benchmark.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "string(text) AS text"
    ).distinct()
    blocks = _split_for_broadcast(items)
    indexes = (
        broadcast_object(
            documents.sparkSession, _BenchmarkIndex(block.toArrow(), window_words)
        )
        for block in blocks
    )
    if len(blocks) == 1:
        return documents.withColumn("contamination", _search(next(indexes)))

    hits = None
    for index in indexes:
        block_hits = documents.select(
            document_key(), _search(index).alias("found")
        ).filter("found.n_hit > 0")
        block_hits = materialize(
            block_hits.select("document", "found.spans", "found.item_ids")
        )
        hits = block_hits if hits is None else hits.union(block_hits)
        index.destroy()
    hits_by_document = hits.groupBy("document").agg(
        F.flatten(F.collect_set("spans")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    joined = join_by_document(
        documents,
        prepare_join_side(hits_by_document, F.size("spans") + F.size("item_ids")),
    )
    merged = apply_text_udf(
        _merge_contamination,
        _CONTAMINATION_SCHEMA,
        "row.text",
        "spans",
        F.coalesce("item_ids", F.array()),
    )
    row = F.col("row").withField("contamination", F.col("merged"))
    return (
        joined.select("row", merged.alias("merged"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the documents with no benchmark matches, preserving all columns."""
    packed = documents.select(F.struct("*").alias("row"), "doc_id", "text")
    return (
        find_contamination(packed, benchmark, window_words)
        .filter("contamination.n_hit = 0")
        .select("row.*")
    )


def _split_for_broadcast(items: DataFrame) -> list[DataFrame]:
    """Hash-partition ``items``, increasing the number of blocks until each fits within the broadcast limit."""
    max_bytes = MAX_BENCHMARK_BYTES.get(items.sparkSession)
    item_bytes = F.octet_length("text") + F.octet_length("item_id")
    n_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        largest_block_bytes = block_sizes.agg(F.max("bytes")).first()[0] or 0
        if largest_block_bytes <= max_bytes:
            return [
                items.filter((block_id == i) & F.col("text").isNotNull())
                for i in range(n_blocks)
            ]
        n_blocks = n_blocks * largest_block_bytes // max_bytes + 1


def _search(index: Broadcast) -> Column:
    return apply_text_udf(
        lambda texts: index.value.search(texts), _CONTAMINATION_SCHEMA, "text"
    )


def _merge_contamination(
    texts: pa.Array, spans: pa.Array, item_ids: pa.Array
) -> pa.Array:
    words = Words.of(texts, ALPHANUMERIC)
    return _build_contamination_structs(words, words.inside(spans), item_ids)


def _build_contamination_structs(
    words: Words, hit_mask: np.ndarray, item_ids: pa.Array
) -> pa.Array:
    return to_struct_array(
        n_words=words.counts,
        n_hit=words.count_marked(hit_mask),
        spans=words.spans(hit_mask),
        item_ids=item_ids,
    )


class _BenchmarkIndex:
    """Search index holding the benchmark vocabulary and one Wu-Manber searcher per window length.

    Separate searchers keep short items from reducing the shift distances of longer patterns.
    """

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].unique().sort()
        symbols = encoded.indices.to_numpy()
        word_to_item = np.repeat(
            pc.index_in(items["item_id"], self._item_ids).to_numpy(), words.counts
        )
        window_lengths = np.repeat(np.minimum(words.counts, window_words), words.counts)
        self._searchers: list[tuple[WuManber, np.ndarray, np.ndarray]] = []
        for length in np.unique(window_lengths):
            starts = np.flatnonzero(
                (window_lengths == length) & (words.remaining() >= length)
            )
            patterns, pattern_ids = np.unique(
                symbols[starts[:, None] + np.arange(length)],
                axis=0,
                return_inverse=True,
            )
            pattern_ids, postings = _distinct_pairs(
                pattern_ids.ravel(), word_to_item[starts]
            )
            self._searchers.append(
                (
                    WuManber(patterns),
                    np.searchsorted(pattern_ids, np.arange(len(patterns) + 1)),
                    postings,
                )
            )

    def search(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, ALPHANUMERIC)
        symbols = (
            pc.index_in(words.strings(), self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        hit_mask = np.zeros(len(symbols), bool)
        pairs = [np.empty((2, 0), np.int64)]
        for searcher, offsets, postings in self._searchers:
            starts, pattern_ids = searcher.search(symbols)
            in_same_text = words.text_of(starts) == words.text_of(
                starts + searcher.length - 1
            )
            starts = starts[in_same_text]
            pattern_ids = pattern_ids[in_same_text]
            hit_mask |= ranges_to_mask(starts, starts + searcher.length, len(symbols))
            rows, pattern_ids = _distinct_pairs(words.text_of(starts), pattern_ids)
            counts = offsets[pattern_ids + 1] - offsets[pattern_ids]
            pairs.append(
                np.stack(
                    [
                        np.repeat(rows, counts),
                        postings[concat_ranges(offsets[pattern_ids], counts)],
                    ]
                )
            )
        rows, item_indices = _distinct_pairs(*np.concatenate(pairs, axis=1))
        return _build_contamination_structs(
            words,
            hit_mask,
            to_list_array(rows, self._item_ids.take(item_indices), len(texts)),
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.unique(left.astype(np.int64) << 32 | right)
    return packed >> 32, packed & 0xFFFFFFFF
