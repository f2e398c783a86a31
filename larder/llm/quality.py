"""Document quality from supervised subword embeddings.

Every word and every character n-gram within a word has a learned vector, found by
hashing. A document's vector is the average over its words, and a softmax layer turns it
into class probabilities. Vectors and layer are trained together by stochastic gradient
descent. Since the layer is linear, scoring only needs each vector's product with it.

A word that repeats the one before it also counts as one more feature, because
character n-grams alone cannot tell a stuttering text from a fluent one.

Cases: a null or empty text has the zero vector and gets the layer's bias, so its score
is the share of good documents at large. Without labelled rows every score is 0.5.
"""
from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.inputs import fold, sampled, table
from larder.llm.words import WordRows, joined, kept, rolling_hashes

BUCKETS = 1 << 17
REPEATED = BUCKETS  # the feature of a word that repeats the one before it
NGRAMS = (3, 4)
GOOD = 0.7


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the words, one after another, and where each word's features begin.

    A word has one feature for itself and one for each character n-gram, its ends marked.
    """
    codes, starts, sizes = joined(words)
    owner = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(codes)) - starts[owner]
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for n, rolled in rolling_hashes(codes, max(NGRAMS)):
        if n in NGRAMS:
            inside = place[:len(rolled)] + n <= sizes[owner[:len(rolled)]]
            hashes.append(rolled[inside])
            owners.append(owner[:len(rolled)][inside])
    if len(words):
        powers = np.cumprod(np.full(64, 0xD6E8FEB86659FD93, np.uint64))
        hashes.append(np.add.reduceat(codes * powers[place % 64], starts))
        owners.append(np.arange(len(words)))
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    order = np.argsort(owners, kind="stable")
    return ((mixed >> np.uint64(40)) % np.uint64(BUCKETS)).astype(np.int64)[order], np.searchsorted(owners[order], np.arange(len(words)))


@dataclass
class QualityModel:
    """The product of each feature's vector with the layer, for label 1 against label 0, and the bias."""

    weights: np.ndarray
    bias: float
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def word_rows(self, words: list[str]) -> np.ndarray:
        rows = np.zeros(len(words))
        for i in range(0, len(words), 50_000):
            features, starts = word_features(words[i:i + 50_000])
            sizes = np.diff(starts, append=len(features))
            rows[i:i + 50_000] = np.add.reduceat(self.weights[features], starts) / sizes
        return rows

    def predict(self, texts) -> Iterator[float]:
        known = kept(self.key, lambda: WordRows(self.word_rows))
        for words in known.texts(texts):
            repeats = np.count_nonzero(words[1:] == words[:-1])
            total = known.rows[words].sum() + repeats * self.weights[REPEATED]
            yield float(1 / (1 + np.exp(-np.clip(total / max(1, len(words)) + self.bias, -500, 500))))


def _document_features(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, its distinct features and their weights in its average."""
    if len(texts) > 100:
        return [doc for i in range(0, len(texts), 100) for doc in _document_features(texts[i:i + 100])]
    table = WordRows(lambda words: np.zeros(len(words)))
    numbered = list(table.texts(texts))
    features, starts = word_features(list(table.numbers))
    sizes = np.diff(starts, append=len(features))
    docs = []
    for words in numbered:
        distinct, counts = np.unique(words, return_counts=True)
        n = sizes[distinct]
        where = features[np.repeat(starts[distinct] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        value = np.repeat(counts / n, n)
        where = np.append(where, REPEATED)
        value = np.append(value, np.count_nonzero(words[1:] == words[:-1])) / max(1, len(words))
        where, slot = np.unique(where, return_inverse=True)
        docs.append((where.astype(np.int32), np.bincount(slot, value).astype(np.float32)))
    return docs


def fit(texts: list[str], labels: np.ndarray, dims: int = 8, epochs: int = 8, rate: float = 0.5, batch: int = 16, seed: int = 7) -> QualityModel:
    """Train on texts and their 0/1 labels by stochastic gradient descent with per-vector step sizes."""
    if not len(texts):
        return QualityModel(np.zeros(BUCKETS + 1), 0.0)
    rng = np.random.default_rng(seed)
    docs = _document_features(texts)
    vectors = rng.uniform(-1 / dims, 1 / dims, (BUCKETS + 1, dims))
    share = labels.mean().clip(0.01, 0.99)
    layer, bias = np.zeros((dims, 2)), np.log([1 - share, share])
    steps, layer_steps = np.full(BUCKETS + 1, 1e-8), 1e-8
    for epoch in range(epochs):
        now = rate * (1 - epoch / epochs)
        order = rng.permutation(len(docs))
        for at in range(0, len(docs), batch):
            chosen = order[at:at + batch]
            where = np.concatenate([docs[d][0] for d in chosen])
            value = np.concatenate([docs[d][1] for d in chosen])
            doc = np.repeat(np.arange(len(chosen)), [len(docs[d][0]) for d in chosen])
            means = np.stack([np.bincount(doc, v, len(chosen)) for v in (vectors[where] * value[:, None]).T], 1)
            odds = np.exp((logits := means @ layer + bias) - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True) - np.eye(2)[labels[chosen]]
            back = (error @ layer.T)[doc] * value[:, None]
            used, slot = np.unique(where, return_inverse=True)
            slope = np.stack([np.bincount(slot, b, len(used)) for b in back.T], 1)
            steps[used] += (slope ** 2).mean(1)
            vectors[used] -= now * slope / np.sqrt(steps[used])[:, None]
            slope = means.T @ error
            layer_steps += (slope ** 2).mean()
            layer -= now * slope / np.sqrt(layer_steps)
            bias -= 0.1 * now * error.mean(0)
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = 1500) -> QualityModel:
    """Learn `labels.quality` (0 or 1) from texts of `docs`.

    About `sample_docs` documents of each label are used at most. Where a document has
    several labels the lowest counts; rows with a null text, id or label are not used.
    """
    marks = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sizes = {r[0]: r[1] for r in marks.groupBy("quality").count().collect()}
    # `sample_docs` bounds this table, so texts need not be dealt out to meet it.
    chosen = F.broadcast(sampled(marks, "quality", "doc_id", sample_docs))
    rows = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").toPandas().sort_values(["doc_id", "text"])
    model = fit(list(rows["text"]), rows["quality"].to_numpy(np.int64))
    if len(sizes) == 2:  # a label that was sampled more thinly gets its share back
        kept_share = {q: min(1.0, sample_docs / n) for q, n in sizes.items()}
        model.bias += float(np.log(kept_share[0] / kept_share[1]))
    return model


def quality_of(model: QualityModel, text: Column) -> Column:
    """The probability of label 1 for each text."""

    @F.pandas_udf("double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.predict(texts), dtype=float)

    return predict.asNondeterministic()(text)  # so that a filter on the result doesn't run it twice


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document. One fold in four is held out from learning."""
    held_out = fold(F.col("doc_id"), 4) == 2
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train(docs.where("not held_out"), table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", "held_out", quality_of(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
