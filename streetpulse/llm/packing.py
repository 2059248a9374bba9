"""Pack document pieces into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

The algorithm depends only on lengths, and the number of distinct lengths is bounded by the sequence capacity. It
therefore runs once on the corpus-wide length histogram, and each piece is assigned a slot by its rank among pieces
of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetpulse.llm.documents import with_row_ids

_SLOTS_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("length", "first_rank", "ranks", "copies", "sequence", "offset")
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to rows with a ``length``, replacing columns of those names.

    Every row is assigned, including duplicates, but both columns are null unless the length is 1 to ``capacity``.
    Sequence ids are unique but not consecutive. The lengths in each sequence are independent of input order; pieces
    of equal length are assigned in input order. The size of the broadcast packing plan is bounded by ``capacity``,
    regardless of row count.
    """
    placeholder_columns = {
        "sequence_id": F.lit(None).cast("long"),
        "offset": F.lit(None).cast("long"),
    }
    rows = with_row_ids(
        pieces.withColumns(placeholder_columns).select(
            F.struct("*").alias("piece"),
            F.col("length").cast("long"),
            F.spark_partition_id().alias("lane"),
        ),
        "number",
    )
    is_short = F.col("length").between(1, capacity - 1).eqNullSafe(True)
    partition_counts = rows.filter(is_short).groupBy("lane", "length").count()
    slots, n_sequences = _assign_slots(
        dict(rows.filter(is_short).groupBy("length").count().collect()), capacity
    )

    # Rank within each input partition ("lane") to avoid skew, even when all pieces have the same length.
    partition_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    local_rank = (
        F.row_number().over(Window.partitionBy("lane", "length").orderBy("number")) - 1
    )
    packed = (
        rows.filter(is_short)
        .join(
            partition_counts.select(
                "lane", "length", partition_offset.alias("earlier")
            ),
            ["lane", "length"],
        )
        .withColumn("rank", F.col("earlier") + local_rank)
        .join(F.broadcast(pieces.sparkSession.createDataFrame(slots)), "length")
        .filter("rank >= first_rank AND rank < first_rank + ranks")
        .selectExpr(
            "piece",
            "sequence + (rank - first_rank) DIV copies AS sequence_id",
            "offset + (rank - first_rank) % copies * length AS offset",
        )
    )
    is_full = F.col("length") == capacity
    full_or_invalid = rows.filter(~is_short).select(
        "piece", F.when(is_full, n_sequences + F.col("number")), F.when(is_full, 0)
    )
    piece = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return packed.union(full_or_invalid).select(piece.alias("piece")).select("piece.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``length``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Pack ``histogram[length]`` items of each length, yielding each bin pattern's lengths and its number of bins.

    Each bin is filled greedily with the longest items that fit. Its smallest item is then replaced by the two unpacked
    items that best fill the resulting gap, if together they are longer. The pattern repeats while enough items remain.
    """
    unpacked = _UnpackedItems(histogram, capacity)
    while unpacked.longest(capacity):
        lengths = []
        free_space = capacity
        while length := unpacked.longest(free_space):
            lengths.append(unpacked.take(length))
            free_space -= length
        if (
            free_space
            and len(lengths) > 1
            and (pair := unpacked.best_pair(lengths[-1] + 1, lengths[-1] + free_space))
        ):
            unpacked.add(lengths.pop(), 1)
            lengths.extend(map(unpacked.take, pair))
        pattern = Counter(lengths)
        n_extra_bins = min(
            unpacked.counts[length] // copies for length, copies in pattern.items()
        )
        for length, copies in pattern.items():
            unpacked.add(length, -n_extra_bins * copies)
        yield lengths, 1 + n_extra_bins


class _UnpackedItems:
    """Counts of unpacked items by length. Available lengths are also tracked in a bitset and its reverse."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.counts: Counter[int] = Counter()
        self._capacity = capacity
        self._present = self._mirrored = 0
        for length, count in histogram.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        if bool(self.counts[length]) != bool(self.counts[length] + count):
            self._present ^= 1 << length
            self._mirrored ^= 1 << (self._capacity - length)
        self.counts[length] += count

    def take(self, length: int) -> int:
        self.add(length, -1)
        return length

    def longest(self, max_length: int) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        return (self._present & ((2 << max_length) - 1) | 1).bit_length() - 1

    def best_pair(self, min_total: int, max_total: int) -> tuple[int, int] | None:
        """Return the two item lengths with the largest sum in ``[min_total, max_total]``, or None if no pair fits."""
        for total in range(max_total, min_total - 1, -1):
            longer = (
                self._present & (self._mirrored >> (self._capacity - total))
            ).bit_length() - 1
            if longer > 0 and (2 * longer != total or self.counts[longer] > 1):
                return longer, total - longer
        return None


def _assign_slots(histogram: Mapping[int, int], capacity: int) -> tuple[pa.Table, int]:
    """Return the slot table and the total number of sequences.

    Each row maps a rank range of one length to a run of sequences with the same layout, ``copies`` pieces per sequence.
    """
    slots = []
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for lengths, n_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, copies in Counter(lengths).items():
            slots.append(
                dict(
                    zip(
                        _SLOTS_SCHEMA.names,
                        (
                            length,
                            next_rank[length],
                            n_bins * copies,
                            copies,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            next_rank[length] += n_bins * copies
            offset += length * copies
        sequence_id += n_bins
    return pa.Table.from_pylist(slots, _SLOTS_SCHEMA), sequence_id
