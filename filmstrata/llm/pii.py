"""PII detection and masking using weak supervision (Ratner et al., 2016).

Labelers vote on every candidate span in the corpus. Expectation-maximisation estimates each
labeler's accuracy from their agreement, without hand-labelled data. The resulting soft labels
train the classifier that makes the final prediction for each span.

Spans with the same kind, votes and features are equivalent in both steps, so the corpus is
aggregated into counts per vote pattern. The number of patterns is bounded by the labelers rather
than by the size of the data.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from filmstrata.llm.frames import nest_row, null_to_empty
from filmstrata.llm.logistic import fit_logistic, sigmoid
from filmstrata.llm.pii_labelers import (
    KINDS,
    LABELERS,
    SPAN_FEATURES,
    Candidate,
    candidates,
)
from filmstrata.llm.spans import mask_documents

# Priors: the probability that a candidate is PII, and labeler accuracy with its pseudo-count.
_PRIOR = 0.35
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTES = 20
_ACCURACY_RANGE = (0.55, 0.99)
_RIDGE = 1.0

_PATTERN_WIDTH = 2 + len(LABELERS) + len(SPAN_FEATURES)
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler accuracies and span classifier weights."""

    accuracies: np.ndarray
    weights: np.ndarray

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return valid base-kind spans, plus classifier-accepted spans not already fully covered."""
        matches = list(candidates(text))
        if not matches:
            return []
        accepted = (
            _build_features(np.array([_vote_pattern(span) for span in matches]))
            @ self.weights
            > 0
        )
        covered, spans = bytearray(len(text)), []
        for span, is_accepted in zip(matches, accepted):
            is_new = (
                not span.kind.is_base and covered.find(0, span.start, span.end) >= 0
            )
            if span.is_certain or (is_accepted and is_new):
                covered[span.start : span.end] = b"\1" * len(span.value)
                spans.append((span.kind.name, span.start, span.end))
        return spans


def fit_pii(docs: DataFrame) -> PiiModel:
    """Fit a model to the labeler votes on all candidate spans in `docs`, which may be empty."""

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() for batch in batches for text in batch["text"])
        if counter := Counter(
            _vote_pattern(span) for text in texts for span in candidates(text)
        ):
            yield pa.record_batch(
                {"pattern": list(counter), "n": list(counter.values())}
            )

    partial_counts_df = docs.select(null_to_empty("text").alias("text")).mapInArrow(
        count_patterns, "pattern array<bigint>, n bigint"
    )
    rows = sorted(partial_counts_df.groupBy("pattern").agg(F.sum("n")).collect())
    patterns = np.array([pattern for pattern, _ in rows], int).reshape(
        -1, _PATTERN_WIDTH
    )
    counts = np.array([n for _, n in rows], float)
    is_certain = patterns[:, 1] > 0
    votes = patterns[:, 2 : 2 + len(LABELERS)]
    accuracies, soft_labels = estimate_reliability(votes, counts, is_certain)
    # Without evidence from the corpus, the classifier falls back to the weighted vote.
    prior_weights = np.zeros(len(KINDS) + len(LABELERS) + len(SPAN_FEATURES))
    prior_weights[: -len(SPAN_FEATURES)] = _log_odds(
        np.append(np.full(len(KINDS), _PRIOR), accuracies)
    )
    weights = fit_logistic(
        _build_features(patterns), soft_labels, counts, _RIDGE, prior_weights
    )
    return PiiModel(accuracies, weights)


def estimate_reliability(
    votes: np.ndarray, counts: np.ndarray, is_certain: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each pattern's probability of being PII.

    `votes` has one row per pattern, `counts` holds their frequencies, and `is_certain` flags known
    PII. Labeler errors are assumed to be independent. A single vote carries no information about
    its labeler's accuracy, so only rows with a second vote or a known label are used for fitting.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) + is_certain > 1)
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(1000):
        pii_probs = np.maximum(
            is_certain, sigmoid(_log_odds(_PRIOR) + votes @ _log_odds(accuracies))
        )
        n_correct = (counts * pii_probs) @ (votes > 0) + (counts * (1 - pii_probs)) @ (
            votes < 0
        )
        updated = (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = accuracies
        accuracies = updated.clip(*_ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < 1e-9:
            break
    return accuracies, pii_probs


def find_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Detect PII in each row of `docs`. Return (doc_id, spans), with spans in (kind, start) order.

    If `model` is omitted, one is fitted to `docs`. Valid matches of the base kinds are always
    included; the model only adds spans of other kinds.

    Null text is treated as empty. Spans come from each row's own text, including duplicates and
    rows with a null doc_id. Other columns are ignored, and empty input returns an empty result.
    """
    return docs.select(
        "doc_id",
        _detect_spans(null_to_empty("text"), model or fit_pii(docs)).alias("spans"),
    )


def mask_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Replace each span detected by `find_pii` with `[KIND]`, preserving all rows and columns."""
    spans = _detect_spans(null_to_empty("row.text"), model or fit_pii(docs))
    return mask_documents(nest_row(docs).withColumn("spans", spans))


def _detect_spans(text_col: Column, model: PiiModel) -> Column:
    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def predict_spans(texts: pa.Array) -> pa.Array:
        return pa.array([model.spans(text.as_py()) for text in texts], pa.list_(_SPAN))

    return predict_spans(text_col)


def _vote_pattern(span: Candidate) -> tuple[int, ...]:
    signals = (int(fn(span)) for fn in (*LABELERS, *SPAN_FEATURES))
    return KINDS.index(span.kind), int(span.is_certain), *signals


def _build_features(patterns: np.ndarray) -> np.ndarray:
    return np.hstack([np.eye(len(KINDS))[patterns[:, 0]], patterns[:, 2:]])


def _log_odds(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
