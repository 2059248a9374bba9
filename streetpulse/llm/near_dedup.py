"""Detect near-duplicate documents with a Hamming join on 8-bit MinHash signatures and exact Jaccard verification.

Words are split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds the 64-bit hashes of its
distinct shingles; a text shorter than the shingle size counts as a single shingle. The steps are:

1. Prune documents whose number of corpus-unique MinHash values exceeds the maximum Hamming distance.
2. Collapse documents with identical shingle sets into one node, so exact duplicates add no further cost.
3. Group nodes with similar signatures into neighbourhoods using the multi-index join.
4. Compare the texts within each neighbourhood once, linking those whose full shingle sets meet the Jaccard threshold.

Candidates are never capped, so a pair is missed only if its signatures happen to differ too much. With the default
index, the false negative rate is 1.5e-3 at exactly 80% similarity, 6e-6 at 85%, and 4e-10 at 90%.
"""

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetpulse.llm.documents import (
    join_by_document,
    document_key,
    prepare_join_side,
    with_row_ids,
)
from streetpulse.llm.hamming import MAX_BLOCK_SIZE, MultiIndex
from streetpulse.llm.linking import link_within_groups
from streetpulse.llm.words import (
    NOT_SPACE,
    Words,
    to_binary_array,
    chunks,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    to_struct_array,
)
from streetpulse.plans.scratch import materialize, materialize_and_clean_up

DEFAULT_INDEX = MultiIndex()

# Bits stored per MinHash value. Collisions are harmless: they can only prevent a document from being pruned.
_MINHASH_BITS = 48
_BLOCK_BYTES = 2 * 1024 * 1024
_SKETCH_SCHEMA = "struct<n_shingles: bigint, digest: binary, minima: array<bigint>, signature: binary>"


def find_near_duplicates(
    documents: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    index: MultiIndex = DEFAULT_INDEX,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are linked if their Jaccard similarity is at least ``min_percent`` percent. ``component_id`` is the lowest
    id in the connected component, and ``kept`` is true if it equals the row's id. Texts that are null or have no words
    are never linked. Neither are rows with a null id, which are kept with a null component. Rows that share an id are
    each evaluated on their own text. Other columns are dropped. Below 80 percent, use an index with shorter chunks.
    """
    find_components = functools.partial(
        _find_duplicate_components, documents, min_percent, shingle_words, index
    )
    return materialize_and_clean_up(documents.sparkSession, find_components).selectExpr(
        "document.doc_id",
        "n_shingles",
        "component_id",
        "document.doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    index: MultiIndex = DEFAULT_INDEX,
) -> DataFrame:
    """Keep the row with the lowest id in each component, preserving all columns.

    Rows with the same id and text are also deduplicated.
    """

    def find_duplicate_keys() -> DataFrame:
        components = _find_duplicate_components(
            documents, min_percent, shingle_words, index
        )
        key_counts = components.groupBy(
            "document", F.expr("document = keeper AS stays")
        ).count()
        return key_counts.filter("NOT stays OR count > 1")

    duplicates = materialize_and_clean_up(documents.sparkSession, find_duplicate_keys)
    unique = join_by_document(
        documents, prepare_join_side(duplicates.select("document")), "left_anti"
    ).select("row")
    if duplicates.filter("stays").isEmpty():
        return unique.select("row.*")
    repeated = join_by_document(
        documents,
        prepare_join_side(duplicates.filter("stays").select("document")),
        "left_semi",
    )
    deduplicated = repeated.groupBy("document").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique.union(deduplicated.select("row")).select("row.*")


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes concatenated into one array, and the size of each set."""
    words = Words.of(texts, NOT_SPACE)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = words.gram_hashes(words.hashes(), shingle_words)[
        concat_ranges(words.first[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], np.diff(lengths_to_offsets(is_new)[offsets])


def _find_duplicate_components(
    documents: DataFrame, min_percent: int, shingle_words: int, index: MultiIndex
) -> DataFrame:
    """Return ``document``, ``n_shingles``, ``keeper`` and ``component_id`` for each input row.

    ``keeper`` is the component's canonical (lowest) document key, and ``component_id`` is that document's id.
    """
    texts = documents.select("doc_id", "text")
    sketch = apply_text_udf(
        functools.partial(
            _compute_minhash_sketches,
            shingle_words=shingle_words,
            symbols=index.symbols,
        ),
        _SKETCH_SCHEMA,
        "text",
    )
    sketches = with_row_ids(
        texts.select(document_key(), sketch.alias("sketch")).select(
            "document", "sketch.*"
        ),
        "node",
    )
    is_linkable = F.expr("n_shingles > 0 AND document.doc_id IS NOT NULL")
    linkable = sketches.filter(is_linkable)
    nodes = materialize(
        linkable.join(_count_unique_minhashes(linkable), "node", "left")
        .fillna(0, ["rank"])
        .filter(F.col("rank") <= index.max_distance)
        .groupBy("digest")
        .agg(F.min(F.struct("document", "node", "rank", "signature")).alias("first"))
        .select("digest", "first.*")
    )

    candidates = prepare_join_side(
        nodes.select("document", "node", "rank").join(
            index.neighbourhoods(nodes), "node"
        )
    )
    load = F.greatest(
        F.octet_length("text") / _BLOCK_BYTES,
        F.lit(1 / MAX_BLOCK_SIZE.get(documents.sparkSession)),
    )
    members = materialize(
        texts.select(document_key(), "text")
        .join(candidates, "document")
        .dropDuplicates(["node"])
        .select(
            F.expr("component AS group"),
            "node",
            "rank",
            F.least(load, F.lit(1)).alias("load"),
            "text",
        )
        .withColumnRenamed("text", "payload")
    )
    matcher = functools.partial(
        _make_jaccard_matcher, shingle_words=shingle_words, min_percent=min_percent
    )
    linked = nodes.join(link_within_groups(members, matcher), "node", "left").select(
        "digest", "document", "component"
    )

    canonical_docs = materialize(
        linked.dropna().groupBy("component").agg(F.min("document").alias("keeper"))
    )
    canonical_by_digest = materialize(
        linked.join(canonical_docs, "component")
        .select("digest", "keeper")
        .union(linked.filter("component IS NULL").select("digest", "document"))
    )
    return (
        linkable.join(canonical_by_digest, "digest", "left")
        .select(
            "document", "n_shingles", F.coalesce("keeper", "document").alias("keeper")
        )
        .union(
            sketches.filter(~is_linkable).select("document", "n_shingles", "document")
        )
        .withColumn("component_id", F.col("keeper.doc_id"))
    )


def _count_unique_minhashes(sketches: DataFrame) -> DataFrame:
    """Count the MinHash values unique to each ``node``, as ``rank``. Nodes with no unique values are omitted."""
    return (
        sketches.select("node", F.explode("minima").alias("minimum"))
        .groupBy("minimum")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("rank"))
    )


def _compute_minhash_sketches(
    texts: pa.Array, shingle_words: int, symbols: int
) -> pa.Array:
    shingles, sizes = compute_shingle_sets(texts, shingle_words)
    offsets = lengths_to_offsets(sizes)
    minhashes = np.zeros((len(texts), symbols), np.uint64)
    permuted = np.empty_like(shingles)
    for symbol in range(symbols):
        np.multiply(
            shingles,
            np.uint64(xxhash.xxh3_64_intdigest(b"", seed=symbol) | 1),
            out=permuted,
        )
        minhashes[sizes > 0, symbol] = np.minimum.reduceat(
            permuted, offsets[:-1][sizes > 0]
        )
    # Use the random middle bits: a MinHash value's high bits are zero and its low bits correlate across permutations.
    signatures = (minhashes >> np.uint64(24)).astype(np.uint8)
    row_offsets = np.arange(len(texts) + 1, dtype=np.int32) * symbols
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in zip(offsets[:-1], offsets[1:])
    ]
    return to_struct_array(
        n_shingles=sizes,
        digest=pa.array(digests, pa.binary()),
        minima=pa.ListArray.from_arrays(
            row_offsets, minhashes.view(np.int64).ravel() & (2**_MINHASH_BITS - 1)
        ),
        signature=to_binary_array(signatures.ravel(), row_offsets).cast(pa.binary()),
    )


def _make_jaccard_matcher(
    texts: pa.Array, shingle_words: int, min_percent: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    shingle_sets = [
        compute_shingle_sets(texts[chunk], shingle_words) for chunk in chunks(texts)
    ]
    shingles, sizes = map(np.concatenate, zip(*shingle_sets))

    # A shingle that occurs in only one text cannot be in any intersection, so it only counts towards the set size.
    _, shingle_ids, doc_freq = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    shared_ids = shingle_ids[is_shared]
    offsets = lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)]
    n_shared = np.diff(offsets)
    in_pivot = np.zeros(len(doc_freq), bool)

    def meets_threshold(
        n_common: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        return 100 * n_common >= min_percent * (sizes[a] + sizes[b] - n_common)

    def is_match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n_common = np.zeros(len(a), np.int64)
        candidates = np.flatnonzero(
            meets_threshold(np.minimum(n_shared[a], n_shared[b]), a, b)
        )
        for pairs in filter(
            len, np.split(candidates, np.flatnonzero(np.diff(a[candidates])) + 1)
        ):
            pivot_shingles = shared_ids[offsets[a[pairs[0]]] : offsets[a[pairs[0]] + 1]]
            others = b[pairs]
            in_pivot[pivot_shingles] = True
            cumulative_hits = lengths_to_offsets(
                in_pivot[shared_ids[concat_ranges(offsets[others], n_shared[others])]]
            )
            n_common[pairs] = np.diff(
                cumulative_hits[lengths_to_offsets(n_shared[others])]
            )
            in_pivot[pivot_shingles] = False
        return meets_threshold(n_common, a, b)

    return is_match
