"""Vectorized tokenization of text batches within a task, using NumPy arrays over their UTF-8 bytes."""

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookup tables for ``bytes.translate`` that flag word bytes. All non-ASCII bytes count as word bytes.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Bytes of text processed at a time. Bounds task memory, as intermediate arrays are about 20x the input size.
CHUNK_BYTES = 2 * 1024 * 1024

WORD_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` covers word positions ``first[i]:first[i + 1]``."""

    data: bytes
    edges: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_table: bytes, lower: bool = True) -> "Words":
        """Split on bytes not flagged in ``word_byte_table``. Nulls yield no words; ``lower`` only lowercases A-Z."""
        data, offsets = to_utf8_buffer(
            pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
        )
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        return cls(
            data.lower() if lower else data, edges, np.searchsorted(edges, offsets) // 2
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.first, positions, side="right") - 1

    def remaining(self) -> np.ndarray:
        """Return the number of words left in the text at each position, including the current word."""
        return np.repeat(self.first[1:], self.counts) - np.arange(self.first[-1])

    def count_marked(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(lengths_to_offsets(mask)[self.first])

    def inside(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the words in their text's spans (``WORD_SPANS_SCHEMA``), which may overlap or be null."""
        text_offsets = np.repeat(
            self.first[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
        )
        starts, ends = (
            text_offsets + bounds.to_numpy() for bounds in spans.flatten().flatten()
        )
        return ranges_to_mask(starts, ends, self.first[-1])

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end of each run of words in ``mask``. Runs never cross text boundaries."""
        is_boundary = np.diff(mask, prepend=False, append=False)
        is_boundary[self.first] = True
        return (
            np.flatnonzero(is_boundary[:-1] & mask),
            np.flatnonzero(is_boundary[1:] & mask) + 1,
        )

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's runs of words in ``mask`` as ``WORD_SPANS_SCHEMA``, relative to its first word."""
        starts, ends = self.runs(mask)
        text_indices = self.text_of(starts)
        spans = to_struct_array(
            start=starts - self.first[text_indices], end=ends - self.first[text_indices]
        )
        return to_list_array(text_indices, spans, len(self.counts))

    def strings(self) -> pa.Array:
        return to_binary_array(self.data, np.append(self.edges, len(self.data))).take(
            np.arange(0, len(self.edges), 2)
        )

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.strings().dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks. Words are read in 8-byte blocks."""
        starts = self.edges[::2]
        lengths = self.edges[1::2] - self.edges[::2]
        uint64_windows = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = _mix_bits(
                uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return _mix_bits(
                np.add(blocks, remaining_bytes.view(np.uint64), out=blocks)
            )

        hashes = hash_blocks(starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_extra)
        offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                starts[word_indices] + offsets, lengths[word_indices] - offsets
            ),
        )
        return hashes

    def gram_hashes(self, word_hashes: np.ndarray, n: int) -> np.ndarray:
        """Combine ``word_hashes`` into a hash of the n-gram starting at each word, truncated at the end of its text."""
        ngram_hashes, width = word_hashes, 1
        while step := min(width, n - width):
            shifted = np.append(
                ngram_hashes[step:], np.zeros(min(step, len(ngram_hashes)), np.uint64)
            )
            tail_lengths = np.minimum(self.counts, step)
            shifted[concat_ranges(self.first[1:] - tail_lengths, tail_lengths)] = 0
            shifted += ngram_hashes * _HASH_MULTIPLIER
            ngram_hashes = _mix_bits(shifted)
            width = width + step
        return ngram_hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each value in place. The mapping is bijective, so it adds no collisions."""
    values ^= values >> np.uint64(31)
    values *= _HASH_MULTIPLIER
    return values


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` in a zero-copy binary array, split at the byte ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from named columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(row_indices: np.ndarray, values: pa.Array, n_rows: int) -> pa.Array:
    """Group ``values`` into one list per row. The values must be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row_indices, np.arange(n_rows + 1)), pa.int32()),
        values,
    )


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts. A slice may exceed ``max_bytes``, but by less than the size of its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // max_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true within any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused and would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *args: Column | str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded chunks of ``text`` and any extra columns in ``args``."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in chunks(columns[0])
            ]
        )
        release_memory()
        return result

    # Mark the UDF nondeterministic so the optimizer does not evaluate it twice when its result is filtered on.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(text, *args)
