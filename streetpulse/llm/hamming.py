"""Hamming-distance self-join of signatures using multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

import functools
import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetpulse.llm.linking import link_within_groups
from streetpulse.llm.words import to_utf8_buffer
from streetpulse.settings import Setting

# Members per block when splitting an oversized bucket or neighbourhood. A task compares at most two blocks at a time.
MAX_BLOCK_SIZE = Setting("spark.streetpulse.llm.blockMembers", 1024)


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing for signatures of ``chunks * chunk_symbols`` one-byte symbols.

    By the pigeonhole principle, signatures that differ in at most ``max_distance`` symbols have a chunk with at most
    ``chunk_errors`` differences. Each chunk is hashed once per combination of that many masked symbols, so such a pair
    is guaranteed to share a bucket.
    """

    chunks: int = 16
    chunk_symbols: int = 6
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.chunk_errors < self.chunk_symbols <= 7:
            raise ValueError(
                "a chunk has at most seven symbols, and fewer errors than symbols"
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def neighbourhoods(self, nodes: DataFrame) -> DataFrame:
        """Return the connected components of all pairs within ``max_distance``, as ``node`` and ``component``.

        ``nodes`` has a unique integer ``node``, its binary ``signature``, and a ``rank`` that is low for nodes that
        are likely to have many neighbours. Isolated nodes are omitted.
        """
        masked_positions = itertools.combinations(
            range(self.chunk_symbols), self.chunk_errors
        )
        masks = [
            sum(0xFF << 8 * position for position in positions)
            for positions in masked_positions
        ]
        chunk_expr = (
            f"substr(signature, chunk * {self.chunk_symbols} + 1, {self.chunk_symbols})"
        )
        members = (
            nodes.withColumn(
                "chunk", F.explode(F.sequence(F.lit(0), F.lit(self.chunks - 1)))
            )
            .withColumn("content", F.expr(f"bigint(conv(hex({chunk_expr}), 16, 10))"))
            .withColumn("mask", F.explode(F.lit(masks).cast("array<bigint>")))
            .select(
                F.expr("xxhash64(chunk, mask, content | mask) AS group"),
                "node",
                "rank",
                F.lit(1 / MAX_BLOCK_SIZE.get(nodes.sparkSession)).alias("load"),
                F.col("signature").alias("payload"),
            )
        )
        return link_within_groups(
            members,
            functools.partial(_make_hamming_matcher, max_distance=self.max_distance),
        )


def _make_hamming_matcher(
    signatures: pa.Array, max_distance: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    symbols = np.frombuffer(to_utf8_buffer(signatures)[0], np.uint8).reshape(
        len(signatures), -1
    )
    return (
        lambda a, b: np.count_nonzero(symbols[a] != symbols[b], axis=1) <= max_distance
    )
