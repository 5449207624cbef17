"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages and only the whole bag has a label.  Every passage is
encoded, gated attention learns from the document labels how much each one tells, and the
document's score is read from the weighted sum of its passages' codes (Ilse et al., 2018).
So a short stretch of junk in a long, clean text can still decide its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.shingles import slices, text_bytes, word_hashes

PASSAGE_BYTES = 400
CODE, GATE = 32, 16

# Kinds of bytes: lower case, upper case, digit, space, line feed, beyond ASCII, other
# control, and each ASCII punctuation mark by itself.
_KIND = np.full(256, 6, np.int64)
_KIND[ord("a") : ord("z") + 1] = 0
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[ord(" ")] = 3
_KIND[ord("\n")] = 4
_KIND[128:] = 5
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_KIND[_MARKS] = np.arange(7, 7 + len(_MARKS))
_KINDS = 7 + len(_MARKS)
_COARSE = np.minimum(_KIND, 7)
FEATURES = _KINDS + 64 + 3


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage of each text, and each text's first row (plus the end).

    Passages are consecutive runs of PASSAGE_BYTES bytes that cover the whole text; an
    empty text has one empty passage.
    """
    data, starts = text_bytes(texts)
    sizes = np.diff(starts)
    passages = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.append(0, np.cumsum(passages))
    text = np.repeat(np.arange(len(sizes)), sizes)
    passage = first[text] + (np.arange(len(data)) - starts[text]) // PASSAGE_BYTES
    total = int(first[-1])
    length = np.maximum(np.bincount(passage, minlength=total), 1)[:, None]
    kinds = np.bincount(passage * _KINDS + _KIND[data], minlength=total * _KINDS).reshape(total, _KINDS)
    coarse = _COARSE[data]
    pairs = np.bincount(passage[1:] * 64 + coarse[:-1] * 8 + coarse[1:], minlength=total * 64).reshape(total, 64)
    words, first_word, begin = word_hashes(data, starts)
    again = np.append(False, words[1:] == words[:-1])[: len(words)]
    again[first_word[:-1][np.diff(first_word) > 0]] = False
    count = np.bincount(passage[begin], minlength=total)
    repeats = np.bincount(passage[begin], again, minlength=total) / np.maximum(count, 1)
    begins = count / length[:, 0]
    rates = np.sqrt(np.hstack([kinds, pairs]) / length)
    return np.hstack([rates, repeats[:, None], begins[:, None], length / PASSAGE_BYTES]).astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the gated attention and the document score."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 0) -> AttentionModel:
        rng = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, CODE), "content": (CODE, GATE), "gate": (CODE, GATE), "attend": (GATE,), "score": (CODE,)}
        weights = {k: (rng.standard_normal(s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
        return cls(weights | {"encode_bias": np.zeros(CODE, np.float32), "score_bias": np.zeros(1, np.float32)})

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Codes, attention and probabilities of bags that begin at ``first`` (plus the end)."""
        w, start = self.weights, first[:-1]
        bag = np.repeat(np.arange(len(start)), np.diff(first))
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(code @ w["content"]), _sigmoid(code @ w["gate"])
        energy = (content * gate) @ w["attend"]
        power = np.exp(energy - np.maximum.reduceat(energy, start)[bag])
        attention = power / np.add.reduceat(power, start)[bag]
        whole = np.add.reduceat(attention[:, None] * code, start)
        chance = _sigmoid(whole @ w["score"] + w["score_bias"])
        return {"bag": bag, "code": code, "content": content, "gate": gate, "attention": attention, "whole": whole, "chance": chance}

    def gradients(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, f = self.weights, self.forward(x, first)
        bag, code, content, gate, attention = (f[k] for k in ("bag", "code", "content", "gate", "attention"))
        error = (f["chance"] - labels) / len(labels)
        toward = (error[:, None] * w["score"])[bag]
        pull = attention * (toward * code).sum(axis=1)
        energy = pull - attention * np.add.reduceat(pull, first[:-1])[bag]
        mixed = energy[:, None] * w["attend"]
        to_content, to_gate = mixed * gate * (1 - content**2), mixed * content * gate * (1 - gate)
        to_code = (attention[:, None] * toward + to_content @ w["content"].T + to_gate @ w["gate"].T) * (1 - code**2)
        return {
            "encode": x.T @ to_code, "encode_bias": to_code.sum(axis=0), "content": code.T @ to_content, "gate": code.T @ to_gate,
            "attend": (content * gate).T @ energy, "score": f["whole"].T @ error, "score_bias": error.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 25, batch: int = 64, rate: float = 0.004) -> AttentionModel:
        """Train by Adam over shuffled batches of whole documents."""
        rng, step = np.random.default_rng(1), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for low in range(0, len(order), batch):
                chosen, step = order[low : low + batch], step + 1
                x = np.concatenate([bags[i] for i in chosen]).astype(np.float32)
                first = np.append(0, np.cumsum([len(bags[i]) for i in chosen]))
                for k, g in self.gradients(x, first, labels[chosen]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    size = np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8
                    self.weights[k] = (self.weights[k] - rate * mean[k] / (1 - 0.9**step) / size).astype(np.float32)
        return self


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            features, first = passage_features(part.column("text"))
            packed = [features[a:b].astype(np.float16).tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(packed, pa.binary())], ["label", "features"])


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept apart for testing: one in five, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, labels: DataFrame, most_documents: int = 6000) -> AttentionModel:
    """Fit the model on labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other values and nulls are
    left out).  At most ``most_documents`` are used, chosen by a hash of their ids, each
    with its whole text.  Without any labels every text scores the same.
    """
    known = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1) & ~held_out("doc_id"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_documents)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("label", "text").mapInArrow(_featured, "label int, features binary").toArrow()
    model = AttentionModel.fresh()
    if not rows.num_rows:
        model.weights["score"][:] = 0
        return model
    bags = [np.frombuffer(b.as_py(), np.float16).reshape(-1, FEATURES) for b in rows.column("features")]
    order = sorted(range(len(bags)), key=lambda i: bags[i].tobytes())  # The same model whatever order tasks end in.
    return model.fit([bags[i] for i in order], rows.column("label").to_numpy().astype(np.float32)[order])


def keep_good_texts(docs: DataFrame, model: AttentionModel, least: float = 0.3) -> DataFrame:
    """Keep the rows whose whole text scores at least ``least``, with all their columns.

    Rows are judged one by one, so ids may be null or repeated; nothing is shuffled.
    """

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                chance = model.forward(*passage_features(part.column("text")))["chance"]
                yield part.filter(pa.array(chance.astype(np.float64) >= least))

    return docs.mapInArrow(good, docs.schema)


def score_quality(docs: DataFrame, model: AttentionModel, least: float = 0.3) -> DataFrame:
    """Score every whole text.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1, higher: label 1 likelier) and
    ``predicted`` (1 if the score is at least ``least``, else 0).  A null text counts as
    empty, and an empty text is scored too.  Only ``text`` enters the score.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                chance = model.forward(*passage_features(part.column("text")))["chance"]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(chance.astype(np.float64))], ["doc_id", "score"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scores = columns.mapInArrow(scored, "doc_id long, score double")
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
