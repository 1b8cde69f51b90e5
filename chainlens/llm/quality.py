"""Document quality from two views that teach each other (co-training).

One classifier sees only the text: how kinds of characters follow each other and how
words repeat. The other sees only metadata such as source and language. Both are
fitted on labelled documents; in every round each labels the documents of the whole corpus
that it is most certain of, and the other learns from them (Blum and Mitchell, COLT 1998).
Learning needs only sums of a fixed size, which Spark adds up, so no document reaches the
driver but the sample of labelled ones. Both views are then calibrated on labelled documents held
back, joined, and applied to the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.staging import stage
from chainlens.llm.textarrays import LOWER, Hasher, chunks, word_spans

ROUNDS, STEPS = 4, 2  # exchanges of labels, and Newton steps after each
SURE = 0.97  # probability from which a view passes its label on
BUCKETS = 64  # of metadata values
_KINDS = np.full(256, 11)  # other ASCII
for _kind, _chars in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
                                b".", b",;:", b"!?", b"'\"()-", b"|<>{}[]\\/_=", b"*#%$&@^~+`"]):
    _KINDS[list(_chars)] = _kind
_KINDS[128:] = 12
N_KINDS = 13


def text_features(hasher: Hasher, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Shares of all pairs of neighbouring character kinds, and of words that repeat
    one of the four before them; one line per text."""
    rows = len(bounds) - 1
    kinds = _KINDS[data]
    row = np.repeat(np.arange(rows), np.diff(bounds))
    same = row[1:] == row[:-1]
    code = (row[:-1] * N_KINDS + kinds[:-1]) * N_KINDS + kinds[1:]
    pairs = np.bincount(code[same], minlength=rows * N_KINDS ** 2).reshape(rows, -1)
    start, end, owner = word_spans(data, bounds)
    words = hasher.span(hasher.sums(LOWER[data]), start, end)
    repeats = [np.bincount(owner[lag:][(words[lag:] == words[:-lag]) & (owner[lag:] == owner[:-lag])], minlength=rows)
               for lag in range(1, 5)]
    return np.sqrt(np.hstack([pairs / np.maximum(1, np.diff(bounds))[:, None],
                              np.array(repeats).T / np.maximum(1, np.bincount(owner, minlength=rows))[:, None]]))


def metadata_buckets(metadata: list[list]) -> np.ndarray:
    """A hashed bucket for every metadata value; numbers count by their magnitude."""
    out = np.zeros((len(metadata[0]) if metadata else 0, len(metadata)), "int16")
    for i, column in enumerate(metadata):
        for row, value in enumerate(column):
            if isinstance(value, (int, float)) and not isinstance(value, bool):
                value = round(2 * np.log2(1 + abs(value))) if np.isfinite(value) else None
            out[row, i] = crc32(str(value).encode()) % BUCKETS
    return out


def indicators(buckets: np.ndarray) -> np.ndarray:
    """One column per bucket of every metadata column, 1 where a document falls into it."""
    out = np.zeros((len(buckets), BUCKETS * buckets.shape[1]))
    for i in range(buckets.shape[1]):
        out[np.arange(len(buckets)), i * BUCKETS + buckets[:, i]] = 1
    return out


@dataclass
class Logistic:
    """Logistic regression with a ridge penalty, fitted by Newton's method."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, spread: tuple[np.ndarray, np.ndarray] | None = None) -> Logistic:
        """Fit to rows in memory; ``spread`` has the means and deviations of the features, if not those of ``x``."""
        centre, scale = spread or (x.mean(0), x.std(0))
        scale = np.where(scale > 1e-9, scale, np.inf)  # constant features take no part
        model = cls(centre, scale, np.zeros(x.shape[1] + 1))
        for _ in range(25):
            before, model = model.weights, model.step(model.sums(x, y))
            if np.abs(model.weights - before).max() < 1e-4:
                break
        return model

    def sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Gradient and Hessian of the likelihood of some rows, in one line. Those of more rows add up."""
        z = np.hstack([(x - self.centre) / self.scale, np.ones((len(x), 1))])
        p = _probability(z @ self.weights)
        return np.append(z.T @ (y - p), (z * (p * (1 - p))[:, None]).T @ z)

    def step(self, sums: np.ndarray, ridge: float = 1.0) -> Logistic:
        """The model after a Newton step, shortened where it would go far."""
        size = len(self.weights)
        penalty = np.full(size, ridge)
        penalty[-1] = 1e-6
        step = np.linalg.solve(sums[size:].reshape(size, size) + np.diag(penalty), sums[:size] - penalty * self.weights)
        return replace(self, weights=self.weights + step / max(1, np.abs(step).max() / 2))

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of a good document."""
        return (x - self.centre) / self.scale @ self.weights[:-1] + self.weights[-1]


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


@dataclass
class QualityModel:
    """Both views and the model that joins their calibrated log-odds."""

    text: Logistic
    metadata: Logistic
    calibrations: tuple[Logistic, Logistic]
    joint: Logistic

    def scores(self, views: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Calibrated probabilities of the text view, the metadata view and both."""
        odds = [c.odds(m.odds(x)[:, None]) for c, m, x in zip(self.calibrations, (self.text, self.metadata), views)]
        return _probability(odds[0]), _probability(odds[1]), _probability(self.joint.odds(np.array(odds).T))


def _add_up(features: DataFrame, work: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray:
    """The sum of ``work`` over all documents' views; few rows of sums reach the driver, however many tasks there are."""
    def one(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [work(_stored_views(part)) for batch in batches for part in _slices(batch)]
        if totals:
            yield one(np.sum(totals, axis=0))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for row in batch.column("sums"):
                part = np.frombuffer(row.as_buffer())
                total = part if total is None else total + part
        if total is not None:
            yield one(total)

    rows = features.mapInArrow(each, "sums binary").repartition(8).mapInArrow(add, "sums binary").collect()
    return np.sum([np.frombuffer(row.sums) for row in rows], axis=0)


def co_train(labelled: list[np.ndarray], good: np.ndarray, features: DataFrame) -> QualityModel:
    """Fit both views. Every fifth labelled document is held back to calibrate them.

    ``features`` has the stored views of all documents. All that a view has labelled count as much together
    as the labelled documents, at most.
    """
    held = np.arange(len(good)) % 5 == 0
    if len(set(good[held])) < 2 or len(set(good[~held])) < 2:
        held = np.ones(len(good), bool)
        fit = held
    else:
        fit = ~held
    known = [x[fit] for x in labelled]
    y = good[fit].astype(float)
    total = _add_up(features, lambda views: np.concatenate([[len(views[0])], *[f(x) for x in views for f in (_sum, _squares)]]))
    spreads, at = [], 1
    for x in known:
        width = x.shape[1]
        mean, squares = total[at:at + width] / total[0], total[at + width:at + 2 * width] / total[0]
        spreads.append((mean, np.sqrt(np.maximum(0, squares - mean ** 2))))
        at += 2 * width
    models = [Logistic.fit(x, y, spread) for x, spread in zip(known, spreads)]
    for _ in range(ROUNDS):
        teachers = models[::-1]
        for _ in range(STEPS):
            taught = _add_up(features, _lesson(models, teachers))
            for i, model in enumerate(models):
                size = len(model.weights) * (len(model.weights) + 1)
                count, sums, taught = taught[0], taught[1:1 + size], taught[1 + size:]
                models[i] = model.step(model.sums(known[i], y) + sums * min(1.0, len(y) / max(1.0, count)))
    odds = [m.odds(x[held])[:, None] for m, x in zip(models, labelled)]
    calibrations = tuple(Logistic.fit(o, good[held].astype(float)) for o in odds)
    both = np.hstack([c.odds(o)[:, None] for c, o in zip(calibrations, odds)])
    return QualityModel(*models, calibrations, Logistic.fit(both, good[held].astype(float)))


def _sum(x: np.ndarray) -> np.ndarray:
    return x.sum(0)


def _squares(x: np.ndarray) -> np.ndarray:
    return (x * x).sum(0)


def _lesson(models: list[Logistic], teachers: list[Logistic]) -> Callable[[list[np.ndarray]], np.ndarray]:
    """For each view, the number and the sums of the documents that the other view is sure of."""
    models, teachers = list(models), list(teachers)

    def sums(views: list[np.ndarray]) -> np.ndarray:
        out = []
        for model, x, teacher, other in zip(models, views, teachers, views[::-1]):
            p = _probability(teacher.odds(other))
            sure = np.maximum(p, 1 - p) >= SURE
            out += [[sure.sum()], model.sums(x[sure], p[sure] > 0.5)]
        return np.concatenate(out)

    return sums


def _views(text: pa.Array, metadata: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text features and metadata buckets, chunk by chunk."""
    hasher = Hasher()
    for first, end, data, bounds in chunks(text):
        values = [m.slice(first, end - first).to_pylist() for m in metadata]
        yield text_features(hasher, data, bounds), metadata_buckets(values) if values else np.zeros((end - first, 0), "int16")


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both views of every document, as bytes."""
    for batch in batches:
        parts = list(_views(batch.column("text"), batch.columns[2:]))
        stored = [pa.array([row.tobytes() for part in parts for row in part[i].astype(kind)], pa.binary())
                  for i, kind in enumerate(("float32", "int16"))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *stored], ["id", "text_view", "metadata_view"])


def _slices(batch: pa.RecordBatch, size: int = 4096) -> Iterator[pa.RecordBatch]:
    return (batch.slice(first, size) for first in range(0, len(batch), size))


def _stored_views(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    text, metadata = (np.frombuffer(b"".join(rows[c].to_pylist()), kind) for c, kind in (("text_view", "float32"), ("metadata_view", "int16")))
    text, metadata = (x.reshape(len(rows), len(x) // max(1, len(rows))) for x in (text, metadata))
    return [text.astype("float64"), indicators(metadata)]


def fit_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...], max_labelled: int = 20_000) -> QualityModel | None:
    """Fit the classifier on ``docs`` (``id``, ``text`` and the ``metadata`` columns).

    ``labels`` has ``id`` and ``good`` (0 or 1); ids labelled both ways and NULLs are ignored.
    About ``max_labelled`` labelled documents, drawn by a hash of their id, are gathered for it; all
    documents take part in the exchange of labels. Without labels of both kinds there is no model: None.
    """
    rows = docs.select("id", "text", *[F.col(c).alias(f"metadata_{i}") for i, c in enumerate(metadata)])
    clean = stage(labels.where("id IS NOT NULL AND good IS NOT NULL").groupBy("id")
                  .agg(F.min("good").alias("good"), F.max("good").alias("other"))
                  .where("good = other").select("id", "good"), "labels")
    chance = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    drawn = clean.where(chance < max_labelled / max(1, clean.count()))
    features = stage(rows.mapInArrow(_features, "id long, text_view binary, metadata_view binary"), "features")
    known = features.join(F.broadcast(drawn), "id").orderBy("id").toArrow()
    good = known["good"].to_numpy() > 0
    if len(set(good.tolist())) < 2:
        return None
    return co_train(_stored_views(known), good, features.select("text_view", "metadata_view"))


def quality(model: QualityModel | None, text: Column, *metadata: Column) -> Column:
    """Scores of a document as a struct (text_score, metadata_score, score, keep).

    The scores are calibrated probabilities of a good document by each view and by both;
    ``keep`` says whether the last is at least a half. NULL texts are empty, and a NULL
    metadata value is a value of its own. Without a model every document scores 1.
    """
    names = ["text_score", "metadata_score", "score", "keep"]

    @F.arrow_udf("text_score double, metadata_score double, score double, keep boolean")
    def scores(text: pa.Array, *metadata: pa.Array) -> pa.Array:
        if model:
            parts = [model.scores((x, indicators(buckets))) for x, buckets in _views(text, list(metadata))]
            found = [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0) for i in range(3)]
        else:
            found = [np.ones(len(text))] * 3
        return pa.StructArray.from_arrays([*map(pa.array, found), pa.array(found[2] >= 0.5)], names)

    return scores(text, *metadata)
