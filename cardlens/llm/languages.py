"""Language identification by averaged subword embeddings and a linear softmax.

Subwords are the runs of one to three bytes of a text's words, hashed into
buckets. A text's vector is the mean embedding of its subwords, and a softmax
over a linear map of it gives the languages. Embeddings and map are trained by
stochastic gradient descent on a sample of labelled rows. A part of the sample
calibrates the score and the bound below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

BUCKETS = 1 << 15
WIDTHS = (1, 2, 3)
DIMENSIONS = 16
#: Labelled rows of each language that training reads, at most and on average.
SAMPLE = 600
#: Share of the texts labelled right in calibration that may be rejected.
REJECTED = 0.002
UNKNOWN = "und"
SEED = 5

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _subwords(data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(width, bucket, whether it counts) of the subword that begins at each byte."""
    folded = _FOLD[data]
    letter = folded != 32
    value = np.zeros(len(data), np.uint32)
    for width in range(1, max(WIDTHS) + 1):
        count = len(data) - width + 1
        if count <= 0:
            return
        value = value[:count] * np.uint32(0x01000193) ^ folded[width - 1:]
        inside = letter[1:count + 1].copy() if width == 3 else letter[:count] | letter[width - 1:]
        if width in WIDTHS:
            hashed = (value * np.uint32(0x9E3779B1) + np.uint32(width)) * np.uint32(0x85EBCA6B)
            yield width, (hashed >> np.uint32(17)).astype(np.int32), inside


@dataclass(frozen=True)
class Model:
    """What training leaves: per bucket and language a score, and the calibration."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float
    least: float

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, and its calibrated probability."""
        column = column.cast(pa.large_string()).fill_null("")
        logits = np.array([self._logits(text) for text in _bytes(column)]).reshape(len(column), len(self.languages))
        chance = _softmax(logits * self.sharpness)
        best = chance.argmax(axis=1) if len(chance) else np.zeros(0, int)
        return [self.languages[i] for i in best], chance[np.arange(len(best)), best]

    def _logits(self, data: np.ndarray) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for first in range(0, len(data), 1 << 18):
            for _, bucket, inside in _subwords(data[first:first + (1 << 18)]):
                seen = np.bincount(bucket[inside], minlength=BUCKETS)
                total += seen @ self.scores
                count += int(inside.sum())
        return total / max(count, 1) + self.bias


def _bytes(column: pa.Array) -> Iterator[np.ndarray]:
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return (data[a:b] for a, b in zip(offsets, offsets[1:]))


def _softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """label, and the text's subword counts as buckets and shares."""
    for batch in batches:
        buckets, shares = [], []
        for data in _bytes(batch["text"].cast(pa.large_string())):
            seen = np.zeros(BUCKETS)
            for first in range(0, len(data), 1 << 18):
                for _, bucket, inside in _subwords(data[first:first + (1 << 18)]):
                    seen += np.bincount(bucket[inside], minlength=BUCKETS)
            at = np.flatnonzero(seen)
            buckets.append(at.astype(np.int32))
            shares.append((seen[at] / max(1, seen.sum())).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch["lang"], pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
            ["lang", "buckets", "shares"])


def train(docs: DataFrame, usable: Column | None = None, sample: int = SAMPLE, epochs: int = 12,
          seed: int = SEED) -> Model | None:
    """Fits a model on rows with a text and a label; ``usable`` narrows them further.

    About ``sample`` rows of each language are read, picked by a seeded hash of their ids: a bound
    on what the driver holds. Whole texts count. None if no row can be learned from.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    rows = rows.where(usable) if usable is not None else rows
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))))
    luck = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    found = (rows.where(luck < share[F.col("lang")]).select("lang", "text")
             .mapInArrow(_features, "lang string, buckets array<int>, shares array<float>").toArrow())
    languages = sorted(counts)
    labels = np.array([languages.index(x) for x in found["lang"].to_pylist()], int)
    texts = [(np.asarray(b.values), np.asarray(s.values)) for b, s in zip(found["buckets"], found["shares"])]
    return _fit(languages, labels, texts, epochs, np.random.default_rng(seed))


def _fit(languages: list[str], labels: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]], epochs: int,
         rng: np.random.Generator) -> Model:
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    linear = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    order = rng.permutation(len(texts))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for i in rng.permutation(used):
            buckets, shares = texts[i]
            vector = shares @ embedding[buckets]
            error = _softmax(vector @ linear + bias)
            error[labels[i]] -= 1
            back = linear @ error
            linear -= rate * np.outer(vector, error)
            bias -= 0.1 * rate * error
            # A text's subwords share its step by their shares, scaled so that the step does not vanish in long texts.
            embedding[buckets] -= rate * np.outer(shares / max(float((shares ** 2).sum()) ** 0.5, 1e-6), back)
    held = held if len(held) else used
    logits = np.array([texts[i][1] @ embedding[texts[i][0]] @ linear + bias for i in held])
    truth = labels[held]
    at = np.arange(len(held))
    grid = np.geomspace(0.05, 5, 40)
    sharpness = float(min(grid, key=lambda s: -np.log(_softmax(logits * s)[at, truth] + 1e-9).mean()))
    chance = _softmax(logits * sharpness)
    right = chance[at, truth][chance.argmax(axis=1) == truth]
    least = float(np.quantile(right, REJECTED)) * 0.9 if len(right) else 0.0
    return Model(languages, (embedding @ linear).astype(np.float64), bias.astype(np.float64), sharpness, least)


def identified(docs: DataFrame, model: Model | None) -> DataFrame:
    """The rows of ``docs`` with lang_pred, score and rejected; columns of those names are replaced.

    A null text, or one without a letter, is ``und`` with score 0 and rejected, as is every text if
    there is no model. Other texts get a learned language. They are rejected if the score is below
    the calibrated bound. Only the column text is looked at.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "rejected": F.lit(True)})

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch["letters_"].to_numpy(zero_copy_only=False)
            languages, scores = model.predict(batch["text"])
            scores = np.where(known, np.clip(scores, 0, 1), 0.0)
            out = pa.array([x if k else UNKNOWN for x, k in zip(languages, known)], pa.string())
            batch = batch.drop_columns(["letters_"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, out, pa.array(scores), pa.array(~known | (scores < model.least))],
                [*batch.schema.names, "lang_pred", "score", "rejected"])

    return docs.withColumn("letters_", letters).mapInArrow(predict, StructType([
        *docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
        StructField("rejected", BooleanType())]))
