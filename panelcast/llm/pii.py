"""Detect and mask personally identifiable information (PII) using weak supervision.

Emails, IP addresses, card numbers and international phone numbers are matched by fixed patterns and
always reported. Looser patterns generate candidate spans, such as names, addresses and secrets.
Regex, gazetteer and context labelers vote on every span. Expectation-maximisation over the votes of
the whole corpus estimates each labeler's reliability, and the resulting labels train the span
classifier that accepts or rejects candidates.

The classifier also learns lexical features (words, suffixes and adjacent tokens) from the names the
labelers recognise. This lets it detect names that have no gazetteer entry or context cue.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import pii_labelers as labelers
from panelcast.llm import weak_supervision as weak
from panelcast.llm.documents import transform_preserving_schema
from panelcast.llm.pii_labelers import (
    LABELERS,
    UNKNOWN_NAME_VOTES,
    extract_mentions,
    traits,
    votes,
    wording,
)
from panelcast.llm.pii_patterns import BASE_PII_KINDS, Span, find_spans
from panelcast.llm.scratch import Scratch
from panelcast.llm.tasks import Columns, with_arrow_columns, map_slices

# Log odds for a name whose lexical features were not seen in training.
UNSEEN_NAME_LOGIT = -1.5

_EVIDENCE_SCHEMA = (
    "votes ARRAY<INT>, traits ARRAY<INT>, wording ARRAY<INT>, n_spans BIGINT"
)
_RESULT_SCHEMA = "pii_spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>, masked_text STRING"


def _count_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        mentions = (
            x
            for _, text, spans in find_spans(batch["text"])
            for x in extract_mentions(text, spans)
        )
        counts = Counter(
            (votes(mention), traits(mention), wording(mention)) for mention in mentions
        )
        columns = enumerate(("votes", "traits", "wording"))
        yield {name: [key[i] for key in counts] for i, name in columns} | {
            "n_spans": [*counts.values()]
        }


def _to_feature_matrix(rows: list, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Convert (vector, count) rows to a feature matrix and a count array, in deterministic order."""
    rows = sorted(rows)
    vectors = np.array([vector for vector, _ in rows], float).reshape(
        len(rows), n_features
    )
    return vectors, np.array([count for _, count in rows], float)


def _sample_examples(
    evidence_df: DataFrame, feature_col: str, n_features: int, max_examples: int
):
    """Hash-sample distinct rows of votes plus ``n_features`` features, and return their weights too."""
    features = F.concat("votes", feature_col).alias("features")
    distinct_df = evidence_df.groupBy(features).agg(F.sum("n_spans"))
    sample = distinct_df.orderBy(F.xxhash64("features")).limit(max_examples).toArrow()
    vectors, counts = _to_feature_matrix(
        [*zip(*sample.to_pydict().values())], len(LABELERS) + n_features
    )
    return vectors, np.log2(1 + counts)


def _fit_lexical_model(
    evidence_df: DataFrame, reliabilities: np.ndarray, max_examples: int
) -> np.ndarray:
    """Fit a model on lexical features alone, using the names the labelers have evidence for."""
    labeled_df = evidence_df.filter(F.size("wording") > 0).filter(
        F.col("votes") != F.lit([*UNKNOWN_NAME_VOTES])
    )
    examples, weights = _sample_examples(
        labeled_df, "wording", labelers.N_LEXICAL_FEATURES, max_examples
    )
    vote_matrix, features = np.hsplit(examples.astype(int), [len(LABELERS)])
    targets = weak.posteriors(vote_matrix, reliabilities)
    return weak.fit_hashed_logistic(
        features, targets, weights, labelers.N_LEXICAL_BUCKETS, UNSEEN_NAME_LOGIT
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with a tag such as [EMAIL]. Overlapping spans are merged into one tag."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic model over a span's votes and features, with each labeler's estimated reliability.

    Names for which no labeler has evidence are scored with ``wording_coefficients`` instead.
    """

    reliabilities: dict[str, float]
    coefficients: np.ndarray
    wording_coefficients: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls, docs: DataFrame, max_examples: int = 20_000, threshold: float = 0.7
    ) -> Self:
        """Fit the classifier on the spans of all documents, in one scan that shuffles only counts.

        Reliabilities are estimated from all votes; the number of distinct vote patterns is bounded
        by the number of labelers. Each submodel trains on up to ``max_examples`` distinct feature
        vectors, sampled by hash. A candidate is accepted if its probability is at least ``threshold``.
        """
        prior = np.array(list(LABELERS.values()))
        span_count = F.sum("n_spans").alias("n_spans")
        with Scratch(docs.sparkSession) as scratch:
            counts_df = map_slices(
                docs.select("text"), _count_evidence, _EVIDENCE_SCHEMA, "text"
            )
            evidence_df = scratch.store(
                counts_df.groupBy("votes", "traits", "wording").agg(span_count)
            )
            vote_patterns = evidence_df.groupBy("votes").agg(span_count).collect()
            reliabilities = weak.estimate_reliabilities(
                *_to_feature_matrix(vote_patterns, len(prior)), prior
            )
            features, weights = _sample_examples(
                evidence_df, "traits", labelers.N_SPAN_FEATURES, max_examples
            )
            lexical_coefficients = _fit_lexical_model(
                evidence_df, reliabilities, max_examples
            )

        targets = weak.posteriors(features[:, : len(prior)], reliabilities)
        prior_coefficients = np.append(
            weak.log_odds(prior), np.zeros(labelers.N_SPAN_FEATURES)
        )
        coefficients = weak.fit_logistic(features, targets, weights, prior_coefficients)
        names = (labeler.__name__ for labeler in LABELERS)
        return cls(
            dict(zip(names, reliabilities.tolist())),
            coefficients,
            lexical_coefficients,
            threshold,
        )

    def _accepts(self, mention: labelers.Mention) -> bool:
        if (labeler_votes := votes(mention)) == UNKNOWN_NAME_VOTES:
            logit = (
                UNSEEN_NAME_LOGIT
                + self.wording_coefficients[list(wording(mention))].sum()
            )
        else:
            logit = self.coefficients @ (labeler_votes + traits(mention))
        return weak.sigmoid(logit) >= self.threshold

    def _chosen(self, text: str, spans: list[Span]) -> Iterator[Span]:
        """Yield all base spans, plus accepted candidates that overlap no previously selected span."""
        covered = np.zeros(len(text), bool)
        for span, mention in zip(spans, extract_mentions(text, spans)):
            span_coverage = covered[span.start : span.end]
            if (
                span.kind in BASE_PII_KINDS
                or not span_coverage.any()
                and self._accepts(mention)
            ):
                span_coverage[:] = True
                yield span

    def __call__(self, texts: pa.Array) -> Columns:
        """Return the PII spans and masked text for each input; masked text is null if unchanged."""
        pii_spans = [[]] * len(texts)
        masked_texts = [None] * len(texts)
        for row, text, spans in find_spans(texts):
            if selected := list(self._chosen(text, spans)):
                pii_spans[row], masked_texts[row] = selected, _mask_spans(
                    text, selected
                )
        return {"pii_spans": pii_spans, "masked_text": masked_texts}


def find_pii(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Add the ``pii_spans`` (kind, start, end) and ``masked_text`` columns.

    Span offsets are in code points, and spans are sorted by kind and start. If no classifier is
    given, one is fitted on ``docs``. Null or empty text has no spans and is left unchanged, and very
    long texts are scanned in full. Duplicate rows are each scanned and each contribute votes. Other
    columns are preserved unless an output column has the same name, and empty input produces an
    empty result.
    """
    annotated_df = with_arrow_columns(
        docs, classifier or SpanClassifier.fit(docs), _RESULT_SCHEMA, "text"
    )
    return annotated_df.withColumn("masked_text", F.coalesce("masked_text", "text"))


def mask_pii(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Return all rows, with the spans detected by :func:`find_pii` replaced by tags."""

    def mask_text(df: DataFrame) -> DataFrame:
        return find_pii(df, classifier).withColumn("text", F.col("masked_text"))

    return transform_preserving_schema(docs, mask_text)
