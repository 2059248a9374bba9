"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import functools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from streetpulse.llm.words import (
    to_binary_array,
    chunks,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    to_utf8_buffer,
)

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Each distinct word is tokenized once per span of this size. All other steps run in small chunks to limit memory use.
_VOCABULARY_SPAN_BYTES = 9 * 1024 * 1024
_CHUNK_BYTES = 512 * 1024
_BYTES_PER_CALL = 128 * 1024
_WORDS_PER_INPUT = 256


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split documents longer than ``max_tokens`` into pieces.

    Only a document's first piece can be shorter than ``max_tokens``. ``start`` is the piece's token offset within the
    document, and ``ids`` holds its token ids as little-endian uint32 values. A null or empty text yields only
    ``end_id``. Every row is treated as a document, including duplicates and rows with a null id; other columns are
    dropped. ``tokenizer_file`` is a ``tokenizers`` JSON file that only needs to exist on the driver.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            for span in chunks(batch["text"], _VOCABULARY_SPAN_BYTES):
                for chunk, ids, offsets in encoder.encode(batch["text"][span]):
                    ids_with_eos = np.insert(ids, offsets[1:], end_id).astype(
                        "<u4", copy=False
                    )
                    yield _build_pieces_batch(
                        batch["doc_id"][span][chunk],
                        ids_with_eos,
                        np.diff(offsets) + 1,
                        max_tokens,
                    )
                release_memory()

    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    ).mapInArrow(tokenize_partition, PIECES_SCHEMA)


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_tokens)
    rows = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = token_counts[rows] - (piece_counts[rows] - 1 - piece_indices) * max_tokens
    starts = np.maximum(ends - max_tokens, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": to_binary_array(
                ids, ids.itemsize * lengths_to_offsets(ends - starts)
            ).cast(pa.binary()),
        }
    )


class Encoder:
    """Tokenizer wrapper that returns the same ids as the library but encodes each distinct word once where possible."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each chunk's slice, flattened token ids and per-text offsets. No special tokens are added."""
        text_chunks = list(chunks(texts, _CHUNK_BYTES))
        if not _is_plain_byte_level(self._tokenizer):
            yield from (
                (chunk, *self._encode_whole(texts[chunk].fill_null("")))
                for chunk in text_chunks
            )
            return
        words, offsets_by_chunk = zip(
            *(_split_words(texts[chunk]) for chunk in text_chunks)
        )
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        vocabulary = words.dictionary
        ids_by_word = pa.concat_arrays(
            [
                self._encode_words(vocabulary[chunk])
                for chunk in chunks(vocabulary, _CHUNK_BYTES)
            ]
        )
        for chunk, offsets, start in zip(
            text_chunks,
            offsets_by_chunk,
            lengths_to_offsets([offsets[-1] for offsets in offsets_by_chunk]),
        ):
            ids = ids_by_word.take(words.indices[start : start + offsets[-1]])
            yield chunk, ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words are concatenated for encoding, then split using token byte lengths."""
        data, offsets = to_utf8_buffer(words)
        is_input_start = ~_find_word_boundaries(data)[offsets]
        is_input_start[::_WORDS_PER_INPUT] = True
        ids, _ = self._encode_whole(
            to_binary_array(data, offsets[is_input_start]).cast(pa.large_string())
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = []
        for chunk in chunks(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            id_arrays.append(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
                )
            )
        ids = pa.concat_arrays(id_arrays)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _is_plain_byte_level(tokenizer):
            # Disable the BPE cache: distinct words never hit it, and it would outlive the tokenizer in a reused worker.
            tokenizer.model._resize_cache(0)
        return tokenizer

    @functools.cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether tokens preserve the input bytes exactly and never span a word and the whitespace after it."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(tokenizer.model, models.BPE)
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        )
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words, including their leading whitespace, and the per-text offsets into it."""
    data, offsets = to_utf8_buffer(texts)
    is_boundary = _find_word_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).cast(pa.binary()), np.searchsorted(
        boundaries, offsets
    )


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the byte offsets where a space or line feed follows a known non-whitespace character.

    Only printable ASCII and two-byte characters from U+00C0 onwards are treated as known non-whitespace.
    """
    padded = np.frombuffer(b"\0\0" + data + b"\0", np.uint8)
    lead_byte = padded[:-2]
    prev_byte = padded[1:-1]
    current_byte = padded[2:]
    follows_non_whitespace = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    return follows_non_whitespace & (
        (current_byte == ord(" ")) | (current_byte == ord("\n"))
    )
