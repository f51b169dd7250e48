"""Text quality by multiple-instance learning: passages are encoded one by one and weighed by attention."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import labelled_sample

PASSAGE_WORDS = 64
HIDDEN = 16

# Kinds of bytes whose shares describe a passage.
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:'\"-()?", b"!", b" ", b"|<>{}[]=_/\\", b"#$%&*+@^`~")
KIND = np.full(256, len(_KINDS), np.uint8)  # the rest: non-ASCII and control characters
for _k, _bytes in enumerate(_KINDS):
    KIND[list(_bytes)] = _k
FEATURES = len(_KINDS) + 5


def passage_features(text: str | None) -> np.ndarray:
    """One row for each passage of ``PASSAGE_WORDS`` words; a text without words is one passage of zeros."""
    words = (text or "").encode().split()
    rows = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES))
    for row, at in zip(rows, range(0, len(words), PASSAGE_WORDS)):
        own = words[at:at + PASSAGE_WORDS]
        line = b" ".join(own)
        row[:len(_KINDS) + 1] = np.bincount(KIND[np.frombuffer(line, np.uint8)], minlength=len(_KINDS) + 1) / len(line)
        row[-4:] = len(set(own)) / len(own), sum(map(bytes.__eq__, own, own[1:])) / len(own), min(len(line) / len(own), 40) / 10, np.log(len(own))
    return rows


@dataclass
class Attention:
    """A gated attention network over the passages of a document."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """``x``: standardised passages of all documents in turn; ``first``: where each document starts."""
        w, n = self.weights, np.diff(first, append=len(x))
        code = np.tanh(x @ w["encode"] + w["encode_0"])
        content, gate = np.tanh(code @ w["content"]), 1 / (1 + np.exp(-code @ w["gate"]))
        energy = (content * gate) @ w["attend"]
        share = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first), n))
        share /= np.repeat(np.add.reduceat(share, first), n)
        pooled = np.add.reduceat(share[:, None] * code, first)
        score = 1 / (1 + np.exp(-(pooled @ w["score"] + w["score_0"])))
        return {"n": n, "code": code, "content": content, "gate": gate, "share": share, "pooled": pooled, "score": score}

    def gradients(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, f = self.weights, self.forward(x, first)
        code, content, gate, share = f["code"], f["content"], f["gate"], f["share"]
        error = (f["score"] - y) / len(y)
        pooled = np.repeat(error[:, None] * w["score"], f["n"], axis=0)
        worth = (code * pooled).sum(axis=1)
        energy = share * (worth - np.repeat(np.add.reduceat(share * worth, first), f["n"]))
        both = energy[:, None] * w["attend"]
        d_content, d_gate = both * gate * (1 - content ** 2), both * content * gate * (1 - gate)
        d_code = (share[:, None] * pooled + d_content @ w["content"].T + d_gate @ w["gate"].T) * (1 - code ** 2)
        return {"encode": x.T @ d_code, "encode_0": d_code.sum(axis=0), "content": code.T @ d_content, "gate": code.T @ d_gate,
                "attend": (content * gate).T @ energy, "score": f["pooled"].T @ error, "score_0": error.sum(keepdims=True)}

    def score(self, texts: pd.Series) -> np.ndarray:
        out = np.zeros(len(texts))
        for at in range(0, len(texts), 256):
            bags = [passage_features(t) for t in texts.iloc[at:at + 256]]
            first = np.cumsum([0, *map(len, bags)])[:-1]
            out[at:at + 256] = self.forward((np.concatenate(bags) - self.mean) / self.scale, first)["score"]
        return out


def train_attention(bags: list[np.ndarray], y: np.ndarray, steps: int = 250, rate: float = 0.03, seed: int = 3) -> Attention:
    """Fit the network to documents' labels with Adam over the whole sample."""
    x, first = np.concatenate(bags), np.cumsum([0, *map(len, bags)])[:-1]
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - mean) / scale
    draw = lambda *shape: np.random.default_rng([seed, *shape]).normal(0, shape[0] ** -0.5, shape)
    model = Attention(mean, scale, {
        "encode": draw(x.shape[1], HIDDEN), "encode_0": np.zeros(HIDDEN), "content": draw(HIDDEN, HIDDEN), "gate": draw(HIDDEN, HIDDEN),
        "attend": draw(HIDDEN), "score": draw(HIDDEN), "score_0": np.zeros(1)})
    slow, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in model.gradients(x, first, y).items():
            g = g + 1e-4 * model.weights[k]
            slow[k] = 0.9 * slow[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            model.weights[k] = model.weights[k] - rate * (slow[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def quality_score(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_docs: int = 4000) -> Column:
    """A column that scores ``text``: 0 to 1, higher for text that is likelier good.

    Learns from the texts of up to ``sample_docs`` rows of ``labels`` (doc_id and ``label``, 1 for
    good).  All passages of a text count; null and empty texts are one empty passage.  Without
    labels of both kinds every score is 0.5.
    """
    @F.pandas_udf("array<array<double>>")
    def bag(texts: pd.Series) -> pd.Series:
        return pd.Series([passage_features(t).tolist() for t in texts])

    known = labelled_sample(docs, labels, label, sample_docs).select("doc_id", "label", bag("text").alias("bag")).toPandas().sort_values("doc_id")
    y = known["label"].to_numpy(np.float64)
    if len(np.unique(y)) < 2:
        return F.lit(0.5)
    model = train_attention([np.stack(b) for b in known["bag"]], y)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return score("text")


def quality_scores(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Per row of ``docs``: doc_id and its ``quality_score``, whose options it takes."""
    return docs.select("doc_id", quality_score(docs, labels, **options).alias("score"))
