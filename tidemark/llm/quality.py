"""Scores document quality by attention over passages.

Labels are known for documents, not for passages: a document is a bag of
passages, and which of them speak for its label has to be learned as well. Each
passage is encoded, a gated attention unit weighs it, and the weighted mean of
the encodings is scored. Encoder, attention and score are trained together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.passages import FEATURES, passage_features
from tidemark.llm.tasks import shards
from tidemark.sinks.files import materialize
from tidemark.sources.tables import spread

# Text bytes described at once; a longer text is scored in pieces that end at white space.
_PIECE = 1 << 19
# Bounds of the training sample: labelled documents, and passages of all of them together (about 50 MB).
MOST_DOCUMENTS = 8_000
MOST_PASSAGES = 250_000


class QualityModel:
    """Gated attention over encoded passages, with its training by gradient descent."""

    def __init__(self, hidden: int = 24, attention: int = 12, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        start = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.center, self.scale = np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32)
        self.weights = {"encode": start(FEATURES, hidden), "encode0": np.zeros(hidden, np.float32),
                        "tanh": start(hidden, attention), "gate": start(hidden, attention),
                        "attend": start(attention), "score": start(hidden), "score0": np.zeros(1, np.float32)}

    def _passages(self, features: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        scaled = np.clip((features - self.center) / self.scale, -8, 8)
        code = np.tanh(scaled @ w["encode"] + w["encode0"])
        bent, gate = np.tanh(code @ w["tanh"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        # The exponent is bounded by the attention weights, so the sums of one text can be added up in pieces.
        return {"scaled": scaled, "code": code, "bent": bent, "gate": gate, "pull": np.exp((bent * gate) @ w["attend"])}

    def sums(self, features: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the attention-weighted sum of its passages' encodings and the sum of the weights."""
        p = self._passages(features)
        first = np.searchsorted(owner, np.arange(texts))
        return np.add.reduceat(p["code"] * p["pull"][:, None], first, axis=0), np.add.reduceat(p["pull"], first)

    def score(self, code: np.ndarray, pull: np.ndarray) -> np.ndarray:
        """Chance of a good label from the sums of a text."""
        return 1 / (1 + np.exp(-((code / pull[:, None]) @ self.weights["score"] + self.weights["score0"])))

    def _gradients(self, features: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, p = self.weights, self._passages(features)
        first = np.searchsorted(owner, np.arange(len(labels)))
        share = p["pull"] / np.add.reduceat(p["pull"], first)[owner]
        mean = np.add.reduceat(p["code"] * share[:, None], first, axis=0)
        error = (1 / (1 + np.exp(-(mean @ w["score"] + w["score0"]))) - labels) / len(labels)
        d_attend = share * error[owner] * ((p["code"] - mean[owner]) @ w["score"])
        d_product = d_attend[:, None] * w["attend"]
        d_bent = d_product * p["gate"] * (1 - p["bent"] ** 2)
        d_gate = d_product * p["bent"] * p["gate"] * (1 - p["gate"])
        d_code = (share * error[owner])[:, None] * w["score"] + d_bent @ w["tanh"].T + d_gate @ w["gate"].T
        d_code *= 1 - p["code"] ** 2
        return {"encode": p["scaled"].T @ d_code, "encode0": d_code.sum(0), "tanh": p["code"].T @ d_bent,
                "gate": p["code"].T @ d_gate, "attend": (p["bent"] * p["gate"]).T @ d_attend,
                "score": mean.T @ error, "score0": error.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 1500, batch: int = 128,
            rate: float = 0.01, decay: float = 1e-4, seed: int = 5) -> None:
        """Train on one feature matrix per document with Adam steps."""
        every = np.concatenate(bags)
        self.center, self.scale = every.mean(0), np.maximum(every.std(0), 1e-3)
        rng, step, epochs = np.random.default_rng(seed), 0, -(-steps // -(-len(bags) // batch))
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for epoch in range(epochs):
            order = rng.permutation(len(bags))
            for start in range(0, len(order), batch):
                chosen, step = order[start:start + batch], step + 1
                owner = np.repeat(np.arange(len(chosen)), [len(bags[i]) for i in chosen])
                found = self._gradients(np.concatenate([bags[i] for i in chosen]), owner, labels[chosen])
                for k, g in found.items():
                    g = g + decay * self.weights[k]
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    ahead = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
                    self.weights[k] = (self.weights[k] - rate * (1 - epoch / epochs) * ahead).astype(np.float32)


def _pieces(text: bytes) -> list[bytes]:
    """The text in pieces of about ``_PIECE`` bytes, cut at spaces where it has any."""
    pieces, start = [], 0
    while len(text) - start > _PIECE:
        cut = text.rfind(b" ", start + _PIECE // 2, start + _PIECE)
        cut = cut if cut > start else start + _PIECE
        pieces.append(text[start:cut])
        start = cut
    return [*pieces, text[start:]]


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", most_documents: int = MOST_DOCUMENTS,
                most_passages: int = MOST_PASSAGES) -> QualityModel:
    """A model of ``labels(id, label)`` with labels 0 and 1, learned from the texts of ``docs``.

    Training takes labelled documents in the order of a hash of their id, each
    with all its passages, as long as there are at most ``most_documents`` of
    them with ``most_passages`` passages together; a document with more passages
    than that is passed over. Of documents with one id, one is taken. Other
    labels and null ids are passed over. Without any labelled document the model
    finds every text good.
    """
    label = F.col(label_col)
    chosen = labels.where(label.isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")) \
        .agg(F.min(label).cast("int").alias("label")).orderBy(F.xxhash64("id"), "id").limit(most_documents)
    # ``chosen`` is bounded by its limit.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")) \
        .join(F.broadcast(chosen), "id")

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards(batches, "text", _PIECE):
            bags = [np.concatenate([passage_features([p])[0] for p in _pieces(text or b"")])
                    for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([len(b) for b in bags], pa.int64()),
                 pa.array([b.tobytes() if len(b) <= most_passages else None for b in bags], pa.binary())],
                ["id", "label", "passages", "bag"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, label int, passages bigint, bag binary"
    described = materialize(rows.mapInArrow(describe, schema).where("bag is not null")
                            .withColumn("row", F.monotonically_increasing_id()), "labelled-passages")
    # One row per id, so at most ``most_documents`` rows without their bags are put in order.
    in_order = Window.orderBy(F.xxhash64("id"), "id")
    taken = described.groupBy("id").agg(F.min(F.struct(F.xxhash64("bag"), "row", "passages")).alias("of")) \
        .select("of.row", F.row_number().over(in_order).alias("place"), F.sum("of.passages").over(in_order).alias("total")) \
        .where(F.col("total") <= most_passages)
    found = sorted(described.join(F.broadcast(taken), "row").select("place", "label", "bag").collect())
    model = QualityModel()
    if found:
        bags = [np.frombuffer(r["bag"], np.float32).reshape(-1, FEATURES) for r in found]
        model.fit(bags, np.array([r["label"] for r in found], np.float32))
    else:
        model.weights["score"][:], model.weights["score0"][:] = 0, 4
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """``docs`` with ``out_col``, the chance from 0 to 1 that a document's label is 1.

    Every passage of the whole text is scored. Null and empty texts count as one
    passage without words. A column that already has the new name is replaced.
    """
    docs = docs.drop(out_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards(batches, text_col, _PIECE):
            pieces = [_pieces(t or b"") for t in batch.column(text_col).cast(pa.binary()).to_pylist()]
            firsts = np.cumsum([len(p) for p in pieces]) - [len(p) for p in pieces]
            code, pull = zip(*(shared.value.sums(*passage_features(group), len(group))
                               for group in _grouped([p for own in pieces for p in own])))
            scores = shared.value.score(np.add.reduceat(np.concatenate(code), firsts, axis=0),
                                        np.add.reduceat(np.concatenate(pull), firsts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores.astype(np.float64))],
                                             [*batch.schema.names, out_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return spread(docs).mapInArrow(run, f"{schema}, `{out_col}` double")


def _grouped(pieces: list[bytes]) -> Iterator[list[bytes]]:
    """Pieces in groups of about ``_PIECE`` bytes."""
    group, held = [], 0
    for piece in pieces:
        if group and held + len(piece) > _PIECE:
            yield group
            group, held = [], 0
        group.append(piece)
        held += len(piece)
    if group:
        yield group
