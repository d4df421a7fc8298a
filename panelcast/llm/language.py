"""Language identification with a bidirectional recurrent network over UTF-8 bytes.

Each text is split into consecutive windows. The network processes each window in both directions
and predicts language probabilities for every byte. Document scores are the mean over all bytes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.errors import InvalidSettingError
from panelcast.llm import arrays
from panelcast.llm.byte_gru import PAD, ByteGru
from panelcast.llm.documents import bind_once
from panelcast.llm.tasks import Columns, with_arrow_columns
from panelcast.operators.joins import SizedLookup
from panelcast.sources import files
from panelcast.sources.tables import create_small_table

UNDETERMINED = "und"
# More distinct labels than there are real languages indicates invalid input.
MOST_LANGUAGES = 10_000
# Within this range, the default unit and update counts scale with sqrt(number of languages).
SIZED_LANGUAGES = (4, 256)
# Maximum windows per inference batch, chosen so that the hidden states fit in the CPU cache.
WINDOWS_AT_ONCE = 1024
# The batch size is reduced if a batch would produce more probabilities than this.
PROBABILITIES_AT_ONCE = 4 * 1024**2

_LETTER = r"\p{L}"
_VERDICT_SCHEMA = "lang_pred STRING, score DOUBLE, lang_scores ARRAY<DOUBLE>"
_SPANS_SCHEMA = "lang_spans ARRAY<STRUCT<lang: STRING, start: BIGINT, end: BIGINT>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Network size, sampling and training settings.

    At most ``max_windows`` distinct windows of ``window_bytes`` are sampled by text hash from all
    parts of the labelled documents, with an equal quota per language. ``n_units`` is the hidden
    size per direction. By default, ``n_units`` and ``n_updates`` scale with the number of
    languages: 8 and 300 for up to four, 16 and 600 for sixteen.
    """

    max_windows: int = 16_000
    window_bytes: int = 128
    n_units: int | None = None
    n_updates: int | None = None
    batch_size: int = 48
    seed: int = 0

    def __post_init__(self):
        sizes = (
            self.max_windows,
            self.window_bytes,
            self.n_units,
            self.n_updates,
            self.batch_size,
        )
        if any(size is not None and size < 1 for size in sizes):
            raise InvalidSettingError("all sizes of the training must be at least 1")

    def effort(self, n_languages: int) -> tuple[int, int]:
        """Return the number of hidden units and training updates for ``n_languages``."""
        scale = np.clip(n_languages, *SIZED_LANGUAGES) ** 0.5
        return self.n_units or math.ceil(4 * scale), self.n_updates or math.ceil(
            150 * scale
        )


def _sample_windows(labelled_df: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample (lang, window) rows in deterministic order, in two scans with no full-text shuffle."""
    size = config.window_bytes
    valid_df = (
        labelled_df.select("lang", "text").dropna().filter(F.col("text").rlike(_LETTER))
    )
    n_windows = F.ceil(F.octet_length("text") / size)
    totals = (
        valid_df.groupBy("lang")
        .agg(F.sum(n_windows))
        .limit(MOST_LANGUAGES + 1)
        .collect()
    )
    if len(totals) > MOST_LANGUAGES:
        raise InvalidSettingError(
            f"lang has more than {MOST_LANGUAGES} different values"
        )
    rates = (
        {"lang": lang, "rate": config.max_windows / len(totals) / n}
        for lang, n in totals
    )
    rates = create_small_table(
        labelled_df.sparkSession, rates, "lang STRING, rate DOUBLE"
    )

    def sample_text(text):
        def is_sampled(start):
            return (
                F.pmod(F.xxhash64(text["hash"], start), F.lit(2**52))
                < F.col("rate") * 2**52
            )

        starts = F.filter(
            F.sequence(F.lit(1), F.octet_length("text"), F.lit(size)), is_sampled
        )
        return F.transform(
            starts, lambda start: F.substring(text["bytes"], start, size)
        )

    seeded_hash = F.xxhash64(F.lit(config.seed), "text").alias("hash")
    windows = bind_once(
        F.struct(seeded_hash, F.col("text").cast("binary").alias("bytes")), sample_text
    )
    return (
        SizedLookup(rates, "lang", len(totals))
        .attach(valid_df, "rate")
        .select("lang", F.explode(windows).alias("window"))
        .distinct()
        .orderBy(F.xxhash64("window"), "lang")
        .limit(config.max_windows)
        .toArrow()
    )


def _split_into_windows(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes as padded windows of ``size``, and each window's text index."""
    data, offsets = arrays.flat_values(texts)
    n_rows = -(-np.diff(offsets) // size)
    pad_positions = np.repeat(offsets[1:], n_rows * size - np.diff(offsets))
    symbols = np.insert(data.astype(np.uint16), pad_positions, PAD)
    return symbols.reshape(-1, size), arrays.offsets_to_row_indices(
        arrays.sizes_to_offsets(n_rows)
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, _LETTER)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the sorted list of languages that its class labels index into."""

    languages: tuple[str, ...]
    network: ByteGru | None
    window_bytes: int

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> Self:
        """Train on the (text, lang) rows that have a language and contain at least one letter.

        The result does not depend on how the input is partitioned. If no rows qualify, no network
        is trained and every text is classified as undetermined.
        """
        sample = _sample_windows(labelled_df, config)
        if not len(sample):
            return cls((), None, config.window_bytes)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        windows, _ = _split_into_windows(sample["window"], config.window_bytes)
        hyperparams = *config.effort(len(languages)), config.batch_size
        network = ByteGru.fit(windows, labels, *hyperparams, config.seed)
        return cls(tuple(languages), network, config.window_bytes)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file, so later runs can apply it to unlabelled corpora."""
        weights = [tensor.tolist() for tensor in self.network or ()]
        record = dict(
            languages=self.languages, window_bytes=self.window_bytes, weights=weights
        )
        files.write_json_record(spark, files.qualify_path(spark, path), record)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`, restoring its weights exactly."""
        record = files.read_json_record(spark, path)
        weights = [np.array(tensor, np.float32) for tensor in record["weights"]]
        network = ByteGru(*weights) if weights else None
        return cls(tuple(record["languages"]), network, record["window_bytes"])

    def _read(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice and its probabilities, shaped (position, language, window)."""
        if self.network:
            capacity = PROBABILITIES_AT_ONCE // (
                self.window_bytes * len(self.languages)
            )
            batch_size = min(WINDOWS_AT_ONCE, capacity + 1)
            for start in range(0, len(windows), batch_size):
                batch_slice = slice(start, start + batch_size)
                yield batch_slice, self.network.probabilities(windows[batch_slice])

    def _names(self, labels: np.ndarray, is_determined: np.ndarray) -> pa.Array:
        names = pa.array([*self.languages, UNDETERMINED])
        return names.take(np.where(is_determined, labels, len(self.languages)))

    def verdicts(self, texts: pa.Array) -> Columns:
        """Predict each text's language by mean-pooling its per-byte probabilities."""
        windows, text_indices = _split_into_windows(texts, self.window_bytes)
        pooled = np.zeros((len(texts), len(self.languages)))
        for batch_slice, probabilities in self._read(windows):
            np.add.at(pooled, text_indices[batch_slice], probabilities.sum(axis=0).T)
        is_determined = _has_letter(texts)
        pooled[~is_determined] = 0
        pooled[is_determined] /= pooled[is_determined].sum(axis=1, keepdims=True)
        labels = np.pad(pooled, ((0, 0), (0, 1))).argmax(axis=1)
        offsets = len(self.languages) * np.arange(len(texts) + 1)
        return {
            "lang_pred": self._names(labels, is_determined),
            "score": pooled.max(axis=1, initial=0),
            "lang_scores": arrays.to_list_array(pooled.ravel(), offsets),
        }

    def spans(self, texts: pa.Array) -> Columns:
        """Segment each text into runs of consecutive bytes with the same predicted language."""
        windows, _ = _split_into_windows(texts, self.window_bytes)
        labels = np.zeros(windows.shape, np.uint16)
        for batch_slice, probabilities in self._read(windows):
            labels[batch_slice] = probabilities.argmax(axis=1).T
        labels = labels[windows != PAD]
        offsets = arrays.flat_values(texts)[1]
        span_offsets = np.union1d(arrays.find_run_offsets(labels), offsets)
        text_indices = np.searchsorted(offsets, span_offsets[:-1], "right") - 1
        names = self._names(labels[span_offsets[:-1]], _has_letter(texts)[text_indices])
        fields = (
            names,
            span_offsets[:-1] - offsets[text_indices],
            span_offsets[1:] - offsets[text_indices],
        )
        runs = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
        return {
            "lang_spans": arrays.to_list_array(
                runs, np.searchsorted(span_offsets, offsets)
            )
        }


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, its pooled probability ``score``, and a per-language ``lang_scores`` map.

    Reads only ``text`` and does not shuffle. Texts that are null or contain no letters get ``und``
    with a score of 0. Long texts are not truncated. Ties go to the first language in sort order.
    Duplicate rows are each labelled, existing columns are preserved unless an output column has the
    same name, and empty input gives an empty result.
    """
    languages = F.lit(list(identifier.languages)).cast("array<string>")
    predictions_df = with_arrow_columns(
        docs, identifier.verdicts, _VERDICT_SCHEMA, "text"
    )
    return predictions_df.withColumn(
        "lang_scores", F.map_from_arrays(languages, "lang_scores")
    )


def find_language_spans(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_spans`` (lang, start, end), segmenting each text's UTF-8 bytes by language.

    Null or empty texts have no spans, and texts without letters are ``und`` throughout. Other edge
    cases are handled as in :func:`identify_languages`.
    """
    return with_arrow_columns(docs, identifier.spans, _SPANS_SCHEMA, "text")
