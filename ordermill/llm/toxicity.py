"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013) uses per-feature learning rates,
and its L1 penalty leaves all but a few of the millions of weights at exactly zero. Tasks train on shards of the
labelled rows in parallel, and their weights are averaged. Scoring is a single scan with no shuffle.

With few labels, the model would fit a toxic text's incidental words as readily as its insults. During training, each
feature is therefore scaled by its leave-one-out log-count ratio, after Wang and Manning, "Baselines and Bigrams" (2012).
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    lower,
    pmod,
    xxhash64,
)

from ordermill.llm.textbatch import (
    NON_ASCII,
    TextBatch,
    hash_to_buckets,
    build_byte_class_table,
    hash_token_pairs,
    apply_text_udf,
    iter_text_batches,
    to_utf8_bytes,
)
from ordermill.sources.scratch import (
    materialize_for_join,
    materialize_observing,
    release,
)

TOXICITY_THRESHOLD = 0.5

# Unigrams, bigrams and skip-grams are hashed into separate ranges. There are far more pairs than words, so in a
# shared range they would often collide with offensive words.
WORD_BITS, PAIR_BITS = 22, 20
PAIR_DISTANCES = (1, 2)
BIAS_INDEX = (1 << WORD_BITS) + len(PAIR_DISTANCES) * (1 << PAIR_BITS)

# Word prefixes of these byte lengths are also features, so that inflections of a word share weights.
STEM_BYTES = (4, 5, 6, 7)

# Feature values relative to a unigram's. A pair needs more evidence than its words to overcome the L1 penalty.
PAIR_VALUE, BIAS_VALUE = 0.25, 4.0
TYPICAL_WORDS = 300
SATURATING_COUNT = 4

# Additive smoothing: a pseudocount per class for every feature, which shrinks the ratios of rare features towards 1.
PRIOR_TEXTS = 4

_WORD_CLASSES = build_byte_class_table((ascii_lowercase + digits).encode() + NON_ASCII)
# Matches UTF-8 encoded Latin-1 symbols, general punctuation and CJK punctuation.
_UNICODE_PUNCTUATION = re.compile(rb"\xc2[\x80-\xbf]|[\xe2\xe3]\x80[\x80-\xbf]")


class TrainingConfig(NamedTuple):
    """Hyperparameters. At most ``max_rows`` labels are used, and each task trains on about ``shard_bytes`` of text."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    epochs: int = 8
    max_rows: int = 50_000
    shard_bytes: int = 24 << 20
    seed: int = 0


class ToxicityModel(NamedTuple):
    """A sparse linear model: the sorted indices of the features with non-zero weights, and those weights."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that a text is toxic. A text with no words is scored on the bias alone."""
        broadcast_model = spark.sparkContext.broadcast((self.features, self.weights))

        def score_batch(batch: TextBatch) -> pa.Array:
            features, weights = broadcast_model.value
            text_indices, batch_features, values = _extract_features(
                batch, among=features
            )
            terms = weights[np.searchsorted(features, batch_features)] * values
            return pa.array(_sigmoid(np.bincount(text_indices, terms, len(batch))))

        return apply_text_udf(
            lower(text), score_batch, "double", _replace_unicode_punctuation
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score`` >= 0.5) per row, keeping duplicates."""
    scored = docs.select(
        "doc_id", model.score(docs.sparkSession, "text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows of ``docs`` that score below ``threshold``."""
    return docs.filter(model.score(docs.sparkSession, "text") < threshold)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the full text of the documents with a ``toxic`` value of 0 or 1 in ``labels``, joined on ``doc_id``.

    If there are more than ``config.max_rows`` labels, those with the smallest seeded hash of the id are sampled. Null
    ids and other label values are skipped, a document with conflicting labels is toxic, and rows are deduplicated.
    Unless both classes are present, the model predicts the smoothed base rate for every text, which is below 0.5
    if there are no toxic examples. The result is independent of the input partitioning.
    """
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .filter(col("toxic").isin(0, 1))
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = doc_labels.orderBy(xxhash64(lit(config.seed), "doc_id"), "doc_id").limit(
        config.max_rows
    )
    examples = docs.select("doc_id", "text").join(
        materialize_for_join(sample), "doc_id"
    )
    examples, metrics = materialize_observing(
        examples.select(
            xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
            to_utf8_bytes(lower("text")).alias("text"),
            "toxic",
        ).distinct(),
        rows=count("*"),
        toxic=count_if(col("toxic") == 1),
        size=F.sum(length("text") + 1),
    )
    base_margin = math.log(
        (metrics["toxic"] + 0.5) / (metrics["rows"] - metrics["toxic"] + 1)
    )
    if 0 < metrics["toxic"] < metrics["rows"]:
        model = _learn(
            examples,
            math.ceil(metrics["size"] / config.shard_bytes),
            base_margin,
            config,
        )
    else:
        model = ToxicityModel(
            np.array([BIAS_INDEX]), np.array([base_margin / BIAS_VALUE])
        )
    release(examples)
    return model


class Ftrl:
    """FTRL-proximal optimizer. Tracks each feature's adjusted gradient sum ``z`` and root sum of squares ``sqrt_n``.

    The margin is offset by ``base_margin``, so the L1 penalty shrinks scores towards the base rate rather than 0.5.
    """

    def __init__(self, size: int, config: TrainingConfig, base_margin: float = 0.0):
        self._state = np.zeros((size, 2), np.float32)
        self._training = config
        self._base_margin = base_margin

    def weights(self, features: np.ndarray) -> np.ndarray:
        """Return the current weights of the given features."""
        return self._proximal(*self._state.take(features, axis=0).T)

    def active(self) -> np.ndarray:
        """Return the indices of the features with non-zero weights."""
        return np.flatnonzero(np.abs(self._state[:, 0]) > self._training.l1)

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Run one update step on a single example. ``features`` must not contain duplicates."""
        z, sqrt_n = self._state.take(features, axis=0).T
        weights = self._proximal(z, sqrt_n)
        gradient = (
            _sigmoid(self._base_margin + (weights * values).sum()) - label
        ) * values
        new_sqrt_n = np.sqrt(sqrt_n * sqrt_n + gradient * gradient)
        self._state[features, 0] = (
            z + gradient - (new_sqrt_n - sqrt_n) / self._training.alpha * weights
        )
        self._state[features, 1] = new_sqrt_n

    def _proximal(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        config = self._training
        inverse_rate = (config.beta + sqrt_n) / config.alpha + config.l2
        return (z.clip(-config.l1, config.l1) - z) / inverse_rate


class _FeatureClassRatios:
    """Toxic-to-clean document frequency ratios for ``suspects``: the features seen in toxic texts, then the bias."""

    def __init__(
        self, vectors: Iterable[tuple[np.ndarray, np.ndarray]], labels: Sequence[int]
    ):
        doc_freqs = np.zeros((2, BIAS_INDEX + 1), np.min_scalar_type(len(labels)))
        for (features, _), label in zip(vectors, labels):
            doc_freqs[label, features] += 1
        totals = doc_freqs.sum(axis=1, keepdims=True) + 1
        self.suspects = np.append(
            np.flatnonzero(doc_freqs[1, :BIAS_INDEX]), BIAS_INDEX
        ).astype(np.int32)
        self._texts = doc_freqs[:, self.suspects]
        self._shares = totals / totals.sum()

    def of(self, places: np.ndarray, leave_out_label: int | None = None) -> np.ndarray:
        """Return half the log-count ratios of ``suspects[places]``, leaving out their source text if its label is given.

        Features that are more common in clean texts get 0, so that harmless words can't offset an insult.
        """
        doc_freqs = self._texts[:, places]
        if leave_out_label is not None:
            doc_freqs[leave_out_label] -= 1
        clean, toxic = doc_freqs / self._shares + PRIOR_TEXTS
        return np.where(
            self.suspects[places] == BIAS_INDEX, 1, np.log(toxic / clean).clip(0) / 2
        ).astype(np.float32)


def _learn(
    examples: DataFrame, num_shards: int, base_margin: float, config: TrainingConfig
) -> ToxicityModel:
    def train_shard(shard: pa.Table) -> pa.Table:
        labels = shard["toxic"].to_pylist()
        order = np.argsort(shard["draw"].to_numpy())
        ratios = _FeatureClassRatios(_iter_feature_vectors(shard["text"]), labels)
        vectors = []
        for (features, values), label in zip(
            _iter_feature_vectors(shard["text"], ratios.suspects), labels
        ):
            indices = np.searchsorted(ratios.suspects, features).astype(np.int32)
            scaled = values * ratios.of(indices, label)
            vectors.append((indices[scaled > 0], scaled[scaled > 0]))
        optimizer = Ftrl(len(ratios.suspects), config, base_margin)
        rng = np.random.default_rng(config.seed)
        for _ in range(config.epochs):
            for row in rng.permutation(order):
                optimizer.learn(*vectors[row], labels[row])
        active = np.union1d(optimizer.active(), [len(ratios.suspects) - 1])
        weights = optimizer.weights(active).astype(np.float64) * ratios.of(active)
        weights[-1] += base_margin / BIAS_VALUE
        return pa.table(
            {
                "feature": ratios.suspects[active[weights != 0]],
                "weight": weights[weights != 0],
            }
        )

    sharded = examples.withColumn(
        "shard", pmod("draw", lit(num_shards)).cast("int")
    ).repartitionById(num_shards, "shard")
    shard_weights = sharded.groupBy("shard").applyInArrow(
        train_shard, "feature int, weight double"
    )
    # Sum as decimals so the result is order-independent. At most one row per hashed feature is collected.
    weight_sum = F.sum(col("weight").cast("decimal(24,12)")).cast("double")
    averaged = (
        shard_weights.groupBy("feature")
        .agg((weight_sum / num_shards).alias("weight"))
        .toArrow()
        .sort_by("feature")
    )
    return ToxicityModel(averaged["feature"].to_numpy(), averaged["weight"].to_numpy())


def _extract_features(
    batch: TextBatch, among: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature) pairs of a batch and their values.

    A value is proportional to the term frequency, capped at ``SATURATING_COUNT``. Mild length normalization keeps the
    incidental features of a long text from adding up to a toxic prediction, while a few insults in it still do.
    """
    starts, ends, token_rows = batch.tokens(_WORD_CLASSES)
    word_hashes = batch.hashes(starts, ends)
    feature_groups = [
        (np.full(len(batch), BIAS_INDEX), np.arange(len(batch))),
        (hash_to_buckets(word_hashes, WORD_BITS), token_rows),
    ]
    for prefix_len in STEM_BYTES:
        eligible = np.flatnonzero(ends - starts >= prefix_len)
        feature_groups.append(
            (
                hash_to_buckets(
                    ~batch.hashes(starts[eligible], starts[eligible] + prefix_len),
                    WORD_BITS,
                ),
                token_rows[eligible],
            )
        )
    for i, distance in enumerate(PAIR_DISTANCES):
        pair_hashes, pair_rows = hash_token_pairs(word_hashes, token_rows, distance)
        feature_groups.append(
            (
                hash_to_buckets(pair_hashes, PAIR_BITS)
                + ((1 << WORD_BITS) + (i << PAIR_BITS)),
                pair_rows,
            )
        )
    features, text_indices = map(np.concatenate, zip(*feature_groups))
    if among is not None:
        feature_mask = np.zeros(BIAS_INDEX + 1, bool)
        feature_mask[among] = True
        selected = np.flatnonzero(feature_mask[features])
        features = features[selected]
        text_indices = text_indices[selected]
    keys = np.sort(text_indices << 32 | features)
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.minimum(np.diff(run_starts, append=len(keys)), SATURATING_COUNT)
    text_indices = keys[run_starts] >> 32
    features = keys[run_starts].astype(np.int32)
    length_norms = (
        TYPICAL_WORDS
        / (np.bincount(token_rows, minlength=len(batch)) + TYPICAL_WORDS / 10)
    ) ** 0.25
    values = (
        counts
        * length_norms[text_indices]
        * np.where(features < 1 << WORD_BITS, 1, PAIR_VALUE)
    )
    return (
        text_indices,
        features,
        np.where(features == BIAS_INDEX, BIAS_VALUE, values).astype(np.float32),
    )


def _iter_feature_vectors(
    texts: pa.ChunkedArray, among: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sparse feature vector as (feature indices, values)."""
    for batch in iter_text_batches(texts, _replace_unicode_punctuation):
        text_indices, features, values = _extract_features(batch, among)
        split_points = np.flatnonzero(np.diff(text_indices)) + 1
        yield from zip(np.split(features, split_points), np.split(values, split_points))


def _replace_unicode_punctuation(text: bytes) -> bytes:
    return text if text.isascii() else _UNICODE_PUNCTUATION.sub(b" ", text)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -80, 80)))
