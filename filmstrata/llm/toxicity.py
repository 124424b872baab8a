"""Toxicity classification based on compression distance.

A text window is flagged if a Zstandard dictionary trained on toxic text compresses it better than
one trained on non-toxic text. A document's score depends on its length and on how many of its
windows reach each compression gain threshold. The weight of each threshold is calibrated on
out-of-fold labelled documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    count_if,
    explode,
    expr,
    pmod,
    xxhash64,
)

from filmstrata.llm import arrays
from filmstrata.llm.dictionaries import (
    GAIN_STEPS,
    DictionaryPair,
    evidence,
    train_dictionary_pair,
    sliding_word_windows,
)
from filmstrata.llm.frames import join_lookup, null_to_empty, select_texts
from filmstrata.llm.logistic import fit_logistic, sigmoid
from filmstrata.llm.words import WordCache
from filmstrata.scratch import materialize

THRESHOLD = 0.3
MAX_EXAMPLES = 8_000
MAX_WINDOWS = 500_000

_NUM_FOLDS = 3
_RIDGE = 0.3
# A large constant feature makes the ridge penalty on the intercept negligible.
_INTERCEPT = 10.0
_NUM_FEATURES = 2 + 2 * len(GAIN_STEPS)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, calibration weights, and the window width in words."""

    dictionaries: DictionaryPair
    weights: np.ndarray
    width: int


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    width: int = 1,
    max_examples: int = MAX_EXAMPLES,
    max_windows: int = MAX_WINDOWS,
) -> ToxicityModel:
    """Train a toxicity model on the documents listed in `labels` (doc_id, toxic).

    At most `max_examples` documents are sampled by hash, and the dictionaries are trained on their
    `max_windows` most frequent windows. These limits bound the data collected to the driver.

    Null labels and IDs are skipped, and documents with conflicting labels are treated as toxic.
    With no labels, every score is close to zero.
    """
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("toxic").cast("boolean")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = join_lookup(select_texts(docs), sample, ["doc_id"], "inner").groupBy(
        "doc_id", "toxic"
    )
    # Duplicate texts share a fold to prevent leakage between training and calibration.
    fold = pmod(F.hash("text"), _NUM_FOLDS)
    examples = materialize(
        labelled.agg(F.max("text").alias("text")).withColumn("fold", fold)
    )

    windows, counts = _window_counts(examples, width, max_windows)
    totals = counts.sum(axis=0)
    out_of_fold_pairs = [
        train_dictionary_pair(windows, *(totals - fold_counts))
        for fold_counts in counts
    ]
    return ToxicityModel(
        train_dictionary_pair(windows, *totals),
        _calibrate(examples, out_of_fold_pairs, width),
        width,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score) per row, where score is the probability that the full text is toxic.

    Null text is scored as empty text. Each row is scored on its own text, including duplicate rows
    and rows with a null doc_id. Other columns are ignored, and empty input returns an empty result.
    """
    return docs.select("doc_id", _score_column(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to the rows that score below `threshold`, preserving all columns."""
    return docs.filter(_score_column(model) < threshold)


def _score_column(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gain_cache = WordCache(model.dictionaries.gains)
        batches = (pa.record_batch({"text": texts}) for texts in text_batches)
        for batch in arrays.split_batches(batches, "text"):
            yield pa.array(
                sigmoid(
                    _build_features(batch["text"], gain_cache, model.width)
                    @ model.weights
                )
            )

    return score(null_to_empty("text"))


def _build_features(texts: pa.Array, gain_cache: WordCache, width: int) -> np.ndarray:
    """Build features, zeroing length for texts with no flagged windows so they score the same."""
    windows = sliding_word_windows(texts, width)
    counts = evidence(windows, gain_cache.values(windows.flatten()).to_numpy())
    counts[:, 0] *= counts[:, 1:].any(axis=1)
    return np.column_stack([np.full(len(counts), _INTERCEPT), counts])


def _window_counts(
    examples: DataFrame, width: int, limit: int
) -> tuple[pa.Array, np.ndarray]:
    """Return windows and their document frequencies, indexed by (fold, toxic/non-toxic, window)."""

    @arrow_udf("array<string>")
    def extract_windows(texts: pa.Array) -> pa.Array:
        return sliding_word_windows(texts, width)

    predicates = [
        f"fold = {fold} AND {label}"
        for fold in range(_NUM_FOLDS)
        for label in ("toxic", "!toxic")
    ]
    table = (
        examples.withColumn("window", explode(array_distinct(extract_windows("text"))))
        .groupBy("window")
        .agg(
            array(*(count_if(expr(predicate)) for predicate in predicates)).alias(
                "counts"
            )
        )
        .orderBy(
            expr("-aggregate(counts, 0L, (total, n) -> total + n)"), xxhash64("window")
        )
        .limit(limit)
        .toArrow()
        .sort_by("window")
    )
    counts = (
        table["counts"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_FOLDS, 2)
    )
    return table["window"].combine_chunks().cast(pa.string()), counts.transpose(1, 2, 0)


def _calibrate(
    examples: DataFrame, out_of_fold_pairs: list[DictionaryPair], width: int
) -> np.ndarray:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches = [WordCache(pair.gains) for pair in out_of_fold_pairs]
        for batch in arrays.split_batches(batches, "text"):
            for fold, gain_cache in enumerate(caches):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                flat = _build_features(fold_batch["text"], gain_cache, width).ravel()
                features = arrays.to_list_array(
                    flat, np.arange(len(fold_batch) + 1) * _NUM_FEATURES
                )
                yield fold_batch.select(["doc_id", "toxic"]).append_column(
                    "features", features
                )

    schema = "doc_id bigint, toxic boolean, features array<double>"
    table = examples.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    # Add empty text as an extra non-toxic example.
    features = np.vstack([features, np.eye(1, _NUM_FEATURES) * _INTERCEPT])
    targets = np.append(table["toxic"].to_numpy(), False).astype(float)
    return fit_logistic(features, targets, np.ones(len(targets)), _RIDGE)
