"""Classify toxicity by compression distance.

Text is considered toxic where it compresses better with a toxic Zstandard dictionary than with an ordinary one.

Labels are document-level, and even a toxic document consists mostly of ordinary words. Dictionaries trained on whole
documents are therefore very similar, and in a wide window the signal from one toxic word is lost in the rounding noise
of the others. Each window is therefore a single word, and the toxic dictionary is trained only on windows that are
characteristic of toxic documents.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetpulse.llm.documents import document_key
from streetpulse.llm.words import (
    ALPHANUMERIC,
    Words,
    chunks,
    apply_text_udf,
    to_struct_array,
    release_memory,
)

# Zstandard stores very short input uncompressed, so pad each window enough for a dictionary match to reduce its size.
_WINDOW_TEMPLATE = b" %b " + b"." * 15

# Shorter windows compress about equally well with or without a match, so their compressed lengths carry no signal.
_MIN_WINDOW_BYTES = 3

_DICTIONARY_BYTES = 128 * 1024
_MAX_TRAINING_WINDOWS = 4000
_MIN_TRAINING_WINDOWS = 1000

# Minimum frequency ratio (toxic to ordinary) and log-likelihood ratio for a window to be characteristic of toxic text.
_MIN_LIFT = 8
_MIN_EVIDENCE = 6

_MODEL_SCHEMA = """toxic_dictionary binary, ordinary_dictionary binary, max_length bigint, min_saving bigint,
    weights array<double>"""

_CALIBRATION_FOLDS = 3
_NUM_LENGTH_CANDIDATES = 5
_SAVING_CANDIDATES = range(6, 0, -1)


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries, window thresholds, and logistic regression weights that map counts to a score.

    A window is flagged if the toxic dictionary compresses it to at most ``max_length`` bytes, and to at least
    ``min_saving`` bytes less than the ordinary dictionary does.
    """

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    max_length: int
    min_saving: int
    weights: Sequence[float]

    def judge(self, text: Column | str) -> Column:
        """Score the full text, returning a struct of ``score`` (0 to 1), ``n_windows`` and ``n_flagged``.

        Null text is treated as empty.
        """
        return apply_text_udf(
            self._judge,
            "struct<score: double, n_windows: bigint, n_flagged: bigint>",
            text,
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, ALPHANUMERIC)
        windows, inverse_indices = words.distinct()
        _, savings = _compute_compression_distances(
            windows, self.toxic_dictionary, self.ordinary_dictionary, self.max_length
        )
        n_flagged = words.count_marked((savings >= self.min_saving)[inverse_indices])
        scores = _sigmoid(
            _build_features(n_flagged, words.counts) @ np.array(self.weights)
        )
        return to_struct_array(
            score=scores, n_windows=words.counts, n_flagged=n_flagged
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 2500,
    sample_bytes: int = 6_000_000,
) -> ToxicityModel:
    """Fit a model on the ``documents`` that have a row in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Whole texts are sampled by hash, up to ``sample_rows`` texts and ``sample_bytes`` total bytes per class. Duplicates
    are counted once. Null ids and labels are ignored, and an id with multiple labels takes the highest. If there are
    no toxic examples, the model classifies nothing as toxic.
    """
    training_sample, toxic_share = _sample_training_texts(
        documents, labels, sample_rows, sample_bytes
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _Sample.of(batches, toxic_share).model()
        release_memory()
        yield pa.RecordBatch.from_pylist([asdict(model)])

    model_rows = (
        training_sample.repartition(1)
        .sortWithinPartitions("version")
        .mapInArrow(fit_partition, _MODEL_SCHEMA)
        .collect()
    )
    return (
        ToxicityModel(*model_rows[0])
        if model_rows
        else _Sample.of([], toxic_share).model()
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. Each row's text is scored independently."""
    return documents.filter(model.judge("text")["score"] < threshold)


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[DataFrame, float]:
    """Return the labelled sample and the toxic share of all labelled texts. Only the sampled texts are shuffled."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
    )
    labelled = (
        documents.select(
            "doc_id", document_key(), F.octet_length("text").alias("bytes")
        )
        .join(doc_labels, "doc_id")
        .groupBy("document.version")
        .agg(F.max("toxic").alias("toxic"), F.max("bytes").alias("bytes"))
        .filter(F.col("bytes").between(1, max_bytes))
        .persist()
    )
    try:
        toxic_share = labelled.agg(
            (F.count_if("toxic") + 0.1) / (F.count("*") + 1)
        ).first()[0]
        label_by_version = {}
        for toxic in (False, True):
            rows = (
                labelled.filter(F.col("toxic") == toxic)
                .orderBy("version")
                .take(max_rows)
            )
            n_within_budget = np.searchsorted(
                np.cumsum([row.bytes for row in rows]), max_bytes, side="right"
            )
            label_by_version |= {row.version: toxic for row in rows[:n_within_budget]}
    finally:
        labelled.unpersist()
    sample_labels = pa.table(
        {
            "version": pa.array(label_by_version, pa.int64()),
            "toxic": pa.array(label_by_version.values(), pa.bool_()),
        }
    )
    texts = documents.select(document_key()["version"].alias("version"), "text")
    return (
        texts.join(
            F.broadcast(documents.sparkSession.createDataFrame(sample_labels)),
            "version",
        ).distinct(),
        toxic_share,
    )


@dataclass(frozen=True)
class _Sample:
    """Labelled texts as a sparse COO matrix: window ``columns[i]`` occurs ``repeats[i]`` times in text ``rows[i]``."""

    windows: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    repeats: np.ndarray
    toxic: np.ndarray
    toxic_share: float

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch], toxic_share: float) -> "_Sample":
        """Build a sample, keeping one text per group of near-duplicates.

        Near-duplicates would make every rare word in a single toxic text look characteristic of the class.
        """
        window_ids: dict[bytes, int] = {}
        entries_by_signature: dict[tuple[int, bool], np.ndarray] = {}
        for batch in (
            batch[chunk] for batch in batches for chunk in chunks(batch["text"])
        ):
            words = Words.of(batch["text"], ALPHANUMERIC)
            windows, inverse_indices = words.distinct()
            columns = np.array(
                [window_ids.setdefault(window, len(window_ids)) for window in windows],
                np.int32,
            )[inverse_indices]
            shingles = words.gram_hashes(words.hashes(), 5)
            for start, end, toxic in zip(
                words.first, words.first[1:], batch["toxic"].to_pylist()
            ):
                entries = np.array(
                    np.unique(columns[start:end], return_counts=True), np.int32
                )
                entries_by_signature.setdefault(
                    (shingles[start:end].max(initial=0), toxic), entries
                )
        rows = np.repeat(
            np.arange(len(entries_by_signature), dtype=np.int32),
            [entries.shape[1] for entries in entries_by_signature.values()],
        )
        columns, counts = np.concatenate(
            [np.empty((2, 0), np.int32), *entries_by_signature.values()], axis=1
        )
        labels = np.array([toxic for _, toxic in entries_by_signature], bool)
        return cls(
            np.array(list(window_ids), object),
            rows,
            columns,
            counts,
            labels,
            toxic_share,
        )

    def model(self) -> ToxicityModel:
        final_dictionaries = self.dictionaries(np.ones_like(self.toxic))
        return ToxicityModel(*final_dictionaries, *self.calibrate(final_dictionaries))

    def dictionaries(self, train_mask: np.ndarray) -> tuple[bytes, bytes]:
        """Train the toxic and ordinary dictionaries on the texts selected by ``train_mask``."""
        toxic_freq, ordinary_freq = (
            np.bincount(
                self.columns[class_mask[self.rows]], minlength=len(self.windows)
            )
            for class_mask in (train_mask & self.toxic, train_mask & ~self.toxic)
        )
        base_rate = (toxic_freq.sum() + 1) / (
            toxic_freq.sum() + ordinary_freq.sum() + 2
        )
        total_freq = np.maximum(toxic_freq + ordinary_freq, 1)
        log_likelihood_ratio = sum(
            observed * np.log(np.maximum(observed, 1) / (total_freq * expected_rate))
            for observed, expected_rate in (
                (toxic_freq, base_rate),
                (ordinary_freq, 1 - base_rate),
            )
        )
        is_toxic_window = (log_likelihood_ratio >= _MIN_EVIDENCE) & (
            toxic_freq / base_rate >= _MIN_LIFT * ordinary_freq / (1 - base_rate)
        )
        return self._train(toxic_freq * is_toxic_window), self._train(
            ordinary_freq * ~is_toxic_window
        )

    def calibrate(
        self, final_dictionaries: tuple[bytes, bytes]
    ) -> tuple[int, int, tuple[float, ...]]:
        """Return the thresholds and weights that minimise log loss on texts held out from dictionary training.

        Savings vary by a few bytes between dictionaries, so the loss under ``final_dictionaries`` is included too.
        Ties are broken in favour of the strictest thresholds.
        """
        lengths, savings = np.zeros((2, len(self.rows)), np.int32)
        for fold in range(_CALIBRATION_FOLDS):
            holdout_mask = np.arange(len(self.toxic)) % _CALIBRATION_FOLDS == fold
            entry_mask = holdout_mask[self.rows]
            columns, inverse_indices = np.unique(
                self.columns[entry_mask], return_inverse=True
            )
            distances = _compute_compression_distances(
                self.windows[columns].tolist(), *self.dictionaries(~holdout_mask)
            )
            lengths[entry_mask], savings[entry_mask] = (
                values[inverse_indices] for values in distances
            )

        # The sample is roughly class-balanced, so reweight it to restore the true class proportions.
        class_sizes = np.maximum(np.bincount(self.toxic, minlength=2), 1)
        ordinary_weight, toxic_weight = (
            len(self.toxic)
            * np.array([1 - self.toxic_share, self.toxic_share])
            / class_sizes
        )
        sample_weights = np.where(self.toxic, toxic_weight, ordinary_weight)
        n_windows = np.bincount(self.rows, self.repeats, len(self.toxic))
        min_length = int(lengths.min()) if lengths.size else 0
        final_distances = [
            values[self.columns]
            for values in _compute_compression_distances(
                self.windows.tolist(), *final_dictionaries
            )
        ]

        def compute_features(
            lengths: np.ndarray, savings: np.ndarray, max_length: int, min_saving: int
        ) -> np.ndarray:
            flagged = np.flatnonzero((lengths <= max_length) & (savings >= min_saving))
            return _build_features(
                np.bincount(self.rows[flagged], self.repeats[flagged], len(self.toxic)),
                n_windows,
            )

        candidates = []
        for thresholds in itertools.product(
            range(min_length, min_length + _NUM_LENGTH_CANDIDATES), _SAVING_CANDIDATES
        ):
            loss, weights = _fit_logistic(
                compute_features(lengths, savings, *thresholds),
                self.toxic,
                sample_weights,
                self.toxic_share,
            )
            final_loss = _log_loss(
                compute_features(*final_distances, *thresholds) @ weights,
                self.toxic,
                sample_weights,
            )
            candidates.append((round(loss + final_loss, 6), *thresholds, weights))
        return min(candidates, key=lambda candidate: candidate[0])[1:]

    def _train(self, frequency: np.ndarray) -> bytes:
        top_indices = np.argsort(-frequency, kind="stable")[
            : min(np.count_nonzero(frequency), _MAX_TRAINING_WINDOWS)
        ]
        padded_windows = [
            _WINDOW_TEMPLATE % window for window in self.windows[top_indices]
        ]
        if not padded_windows:
            return b""
        # Repeat the samples: the trainer rejects very small training sets and keeps content it sees more than once.
        samples = padded_windows * max(3, _MIN_TRAINING_WINDOWS // len(padded_windows))
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=1024, d=8, split_point=1.0
        ).as_bytes()


def _compute_compression_distances(
    windows: list[bytes],
    toxic_dictionary: bytes,
    ordinary_dictionary: bytes,
    max_length: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's compressed length with the toxic dictionary, and the bytes saved over the ordinary one.

    Windows that compress to more than ``max_length`` cannot be flagged, so their saving is left at zero. By default,
    ``max_length`` covers every threshold that calibration would try.
    """
    lengths = _compressed_lengths(windows, toxic_dictionary)
    if max_length is None:
        max_length = lengths.min() + _NUM_LENGTH_CANDIDATES if windows else 0
    candidates = [
        i
        for i in np.flatnonzero(lengths <= max_length)
        if len(windows[i]) >= _MIN_WINDOW_BYTES
    ]
    savings = np.zeros_like(lengths)
    savings[candidates] = (
        _compressed_lengths([windows[i] for i in candidates], ordinary_dictionary)
        - lengths[candidates]
    )
    return lengths, savings


def _compressed_lengths(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    # Use a deep greedy search to find the longest match among many words with a common prefix.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        search_log=9,
        min_match=5,
        hash_log=17,
        chain_log=18,
        window_log=14,
    )
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compression_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=compression_dict, compression_params=params
    ).compress
    return np.array(
        [len(compress(_WINDOW_TEMPLATE % window)) for window in windows], int
    )


def _build_features(n_flagged: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    """Build the feature matrix: an intercept, and the flagged count relative to text length and to its square root.

    The square root reflects the random variation expected at that length. A raw count would classify any very long
    text as toxic through false positives alone.
    """
    n_windows = np.maximum(n_windows, 1)
    flagged_pct = 100 * n_flagged / n_windows
    scaled_count = 10 * n_flagged / np.sqrt(n_windows)
    return np.column_stack(
        [np.ones(len(n_flagged)), np.log1p(flagged_pct), np.log1p(scaled_count)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _log_loss(
    logits: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> float:
    return float(sample_weights @ (np.logaddexp(0, logits) - labels * logits))


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    base_rate: float,
    l2_penalty: float = 0.05,
) -> tuple[float, tuple[float, ...]]:
    """Fit a logistic regression regularised towards always predicting ``base_rate``; return its loss and weights."""
    prior = np.append(
        np.log(base_rate / (1 - base_rate)), np.zeros(features.shape[1] - 1)
    )

    def compute_loss(weights: np.ndarray) -> float:
        return _log_loss(
            features @ weights, labels, sample_weights
        ) + l2_penalty / 2 * np.sum((weights - prior) ** 2)

    weights, improvement = prior, np.inf
    while improvement > 1e-6:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + l2_penalty * (
            weights - prior
        )
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while (improvement := compute_loss(weights) - compute_loss(weights - step)) < 0:
            step /= 2
        weights = weights - step
    return compute_loss(weights), tuple(weights.tolist())
