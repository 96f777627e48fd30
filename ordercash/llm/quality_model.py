"""A quality classifier: logistic regression on hashed word n-grams.

Words and marks are hashed into slots, alone and in pairs, so no vocabulary is
built. The weights are learned one document at a time by follow-the-regularised-
leader updates, which give every slot a rate of its own and leave rare ones at
zero. A score is the sparse dot product of a text's slots with the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.llm.bpe import WordMemory

#: Slots of the weights, and labelled documents to learn from.
SLOTS, SAMPLE = 1 << 20, 8_000
#: Learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
EPOCHS = 3
#: Texts are compared by the shares of their n-grams, times this.
SCALE = 20.0
TOKENS = re.compile(r"\w+|[^\w\s]+")


class Features:
    """The slots of a text: words and runs of marks, and pairs of neighbours."""

    def __init__(self) -> None:
        self.hashes = WordMemory(lambda token: crc32(token.encode()))

    def slots(self, text: str | None) -> np.ndarray:
        tokens = TOKENS.findall(text or "")
        one = np.fromiter(map(self.hashes.__getitem__, tokens), np.uint64, len(tokens))
        two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
        two[one[:-1] == one[1:]] = 1  # any word that is repeated at once
        both = np.concatenate([one, two ^ (two >> np.uint64(29))])
        return (both % np.uint64(SLOTS)).astype(np.int64)


class Ftrl:
    """Logistic regression with follow-the-regularised-leader (proximal) updates; slot ``SLOTS`` is the bias."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(slots)
        slope = (sigmoid(float(w @ values)) - label) * values
        n = self.n[slots]
        self.z[slots] += slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / ALPHA * w
        self.n[slots] = n + slope**2


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def fit(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Learn from rows of ``text`` and ``label``; gives one row with the ``weights``."""
    features, model, examples = Features(), Ftrl(), []
    for text, label in (row for part in rows for row in zip(part["text"], part["label"], strict=True)):
        slots, counts = np.unique(features.slots(text), return_counts=True)
        values = SCALE * counts / max(counts.sum(), 1)
        examples.append((np.append(slots, SLOTS).astype(np.int32), np.append(values, 1.0).astype(np.float32), int(label)))
    for _ in range(EPOCHS):
        for example in examples:
            model.learn(*example)
    yield pd.DataFrame({"weights": [model.weights().astype(np.float32).tobytes()]})


def learn_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE
) -> bytes:
    """The weights learned from about ``sample`` labelled documents, drawn by a hash of their id.

    Labels other than 0 and 1 teach nothing; without any, every document scores 0.5.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).alias("label"))
    draw = F.shiftrightunsigned(F.xxhash64("_id", F.lit(9)), 11).cast("double") / float(1 << 53)
    drawn = known.withColumn("_draw", draw).filter(F.col("_draw") < sample / max(known.count(), 1))
    rows = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text")).join(F.broadcast(drawn), F.col("_doc") == F.col("_id"))
    ordered = rows.select("text", "label", "_draw").repartition(1).sortWithinPartitions("_draw", "label")
    learned = ordered.mapInPandas(fit, "weights binary").first()
    return bytes(learned["weights"]) if learned else np.zeros(SLOTS + 1, np.float32).tobytes()


def score_quality(docs: DataFrame, weights: bytes, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 for each whole text; NULL and empty texts get the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kept: list = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not kept:
            kept.extend((Features(), np.frombuffer(shared.value, np.float32)))
        features, w = kept

        def one(text: str | None) -> float:
            slots = features.slots(text)
            return sigmoid(float(w[SLOTS]) + SCALE * float(w[slots].sum(dtype=np.float64)) / max(len(slots), 1))

        return texts.map(one, na_action=None).astype(float)

    return docs.withColumn(score_col, score(F.col(text_col)))
