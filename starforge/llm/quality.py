"""Document quality by co-training two classifiers that look at different sides of a document.

One reads the text (which kinds of characters follow each other, how varied the words are), the other
what is known about the page (language, source, length, lines). Both start from the labelled
documents. In each round, either labels the unlabelled documents it is surest of and hands them to the
other as further examples. All documents without a label take part: they are scored where they lie, and
only sums over them reach the driver. In the end both are calibrated on labelled documents they were not fitted on, and
their joint probability scores every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.linear import fit_logistic, labelled_sample, probability, with_bias
from starforge.llm.storage import keep

# Most labelled documents that take part in training.
TRAINING_ROWS = 3000
ROUNDS, EXCHANGED_SHARE, SURE = 3, 0.1, 0.95
# What a document labelled by the other view weighs, and what all of them weigh at most for each labelled one.
TAUGHT_WEIGHT, RIDGE = 0.5, 0.3
# Scores that differ by less count as equal; then a hash decides which documents are handed over.
EQUAL = 1e-6
# More partial sums than this are added up on executors first.
DIRECT_SUMS = 64
KEEP_FROM = 0.3
NAME_SLOTS = 32
SCORE_SCHEMA = "content double, metadata double, score double"


def _kinds() -> np.ndarray:
    """The kind of each byte: letters by case and vowel, digits, white space, each common sign, others."""
    kinds = np.full(256, 15, np.int64)
    for byte in range(128):
        char = chr(byte)
        if char.isalpha():
            kinds[byte] = 2 * char.isupper() + (char.lower() in "aeiou")
        elif char.isdigit():
            kinds[byte] = 4
    for kind, chars in enumerate((" ", "\n\r\t", ".,", ";:!?", "'\"()-", "|/\\", "*#%&$@", "<>{}[]=_"), start=5):
        for char in chars:
            kinds[ord(char)] = kind
    kinds[128:] = 13
    return kinds


KINDS = _kinds()


def content_features(text: str) -> np.ndarray:
    """How often each kind of character follows each, and the variety and length of the words."""
    kinds = KINDS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    pairs = np.bincount(kinds[:-1] * 16 + kinds[1:], minlength=256) if len(kinds) > 1 else np.zeros(256)
    words = text.split()
    variety = len(set(words)) / len(words) ** 0.85 if words else 0.0
    return np.concatenate([np.sqrt(pairs / max(1, len(kinds))), [variety, min(3.0, len(text) / max(1, len(words)) / 8)]])


def metadata_features(lang: str | None, source: str | None, n_chars: int, lines: int) -> np.ndarray:
    """Slots for language and source, the length and the mean line length in steps of a factor of two."""
    out = np.zeros(2 * NAME_SLOTS + 32)
    out[zlib.crc32((lang or "").encode()) % NAME_SLOTS] = 1
    out[NAME_SLOTS + zlib.crc32((source or "").encode()) % NAME_SLOTS] = 1
    out[2 * NAME_SLOTS + min(15, int(n_chars).bit_length())] = 1
    out[2 * NAME_SLOTS + 16 + min(15, int(n_chars // (lines + 1)).bit_length())] = 1
    return out


class Model(NamedTuple):
    """Coefficients of the two views, and of the joint probability over their calibrated scores."""

    content: np.ndarray
    metadata: np.ndarray
    calibration: np.ndarray
    joint: np.ndarray


def features(rows: Iterator[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Both views of rows of text, lang and source."""
    content, metadata = [], []
    for text, lang, source in rows:
        text = text or ""
        content.append(content_features(text))
        metadata.append(metadata_features(lang, source, len(text), text.count("\n")))
    return np.array(content), np.array(metadata)


class Exchange(NamedTuple):
    """One round: the views' coefficients, and per view up to and from which score a document is handed over as bad and good."""

    weights: list[np.ndarray]
    limits: list[tuple[float, float]]


def _guesses(views: list[np.ndarray], tie: np.ndarray, weights: list[np.ndarray]) -> list[np.ndarray]:
    return [with_bias(view) @ w + EQUAL * tie for view, w in zip(views, weights)]


def _taught(views: list[np.ndarray], tie: np.ndarray, exchanges: list[Exchange]) -> list[np.ndarray]:
    """What each view was told about documents: 1, 0, or -1 for nothing. The first label stays."""
    told = [np.full(len(tie), -1) for _ in views]
    for weights, limits in exchanges:
        for other, guess, (bad, good) in zip(reversed(told), _guesses(views, tie, weights), limits):
            free = other < 0
            other[free & (guess >= good)] = 1
            other[free & (guess <= bad)] = 0
    return told


class Pool:
    """The unlabelled documents, with both views of each stored once."""

    def __init__(self, docs: DataFrame, labelled: DataFrame):
        """``docs`` has doc_id, text, lang and source; those whose id is in ``labelled`` are left out."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    doc_id, tie, *columns = batch.slice(at, 500).columns
                    views = np.concatenate(features(zip(*(c.to_pylist() for c in columns))), axis=1).astype(np.float32)
                    yield pa.RecordBatch.from_arrays([doc_id, tie, pa.array([v.tobytes() for v in views], pa.binary())],
                                                     names=["doc_id", "tie", "views"])

        tie = F.xxhash64("doc_id", "text") / F.lit(2.0 ** 63)
        rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tie.alias("tie"), "text", "lang", "source")
        viewed = rows.mapInArrow(run, "doc_id long, tie double, views binary").join(labelled.select("doc_id"), "doc_id", "left_anti")
        self.rows = keep(viewed.select("tie", "views"), "quality-pool")
        self.count = self.rows.count()
        self.parts = self.rows.sparkSession.sparkContext.defaultParallelism

    def _map(self, function, schema: str) -> DataFrame:
        """The batches that ``function`` makes of an iterator over (views, tie)."""
        split = len(content_features(""))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def read():
                for batch in batches:
                    if batch.num_rows:
                        both = np.frombuffer(b"".join(batch.column("views").to_pylist()), np.float32).reshape(batch.num_rows, -1)
                        yield [both[:, :split], both[:, split:]], batch.column("tie").to_numpy()
            yield from function(read())

        return self.rows.coalesce(self.parts).mapInArrow(run, schema)

    def limits(self, weights: list[np.ndarray], exchanges: list[Exchange], told: list[int], good: float) -> list[tuple[float, float]]:
        """Per view the scores beyond which it hands over its share of documents, if it is sure enough of them.

        ``told`` is how many documents either view was told about, ``good`` the share of good ones to keep to.
        """
        def run(read):
            for views, tie in read:
                free = [other < 0 for other in reversed(_taught(views, tie, exchanges))]
                yield pa.RecordBatch.from_arrays([pa.array(g, pa.float64(), mask=~f) for g, f in zip(_guesses(views, tie, weights), free)],
                                                 names=["content", "metadata"])

        shares = [min(1.0, EXCHANGED_SHARE * self.count / max(1, self.count - n)) for n in reversed(told)]
        found = self._map(run, "content double, metadata double").agg(*[
            F.percentile_approx(name, [share * (1 - good), 1 - share * good]) for name, share in zip(("content", "metadata"), shares)]).first()
        sure = float(np.log(SURE / (1 - SURE)))
        return [(min(-sure, cuts[0]), max(sure, cuts[1])) if cuts else (-np.inf, np.inf) for cuts in found]

    def sums(self, weights: list[np.ndarray], exchanges: list[Exchange]) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Per view the number of documents it was told about, and the gradient and Hessian of their logistic loss."""
        sizes = [len(w) for w in weights]

        def run(read):
            total = [np.zeros((n + 1, n + 1)) for n in sizes]
            for views, tie in read:
                for out, view, label, w in zip(total, views, _taught(views, tie, exchanges), weights):
                    known = label >= 0
                    x = with_bias(view[known])
                    p = probability(x @ w)
                    out[:-1, :-1] += (x * (p * (1 - p))[:, None]).T @ x
                    out[-1, :-1] += x.T @ (p - label[known])
                    out[-1, -1] += known.sum()
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([t.ravel() for t in total]).tobytes()], pa.binary())], names=["sums"])

        def add(batches):
            total = sum(np.frombuffer(value.as_py()) for batch in batches for value in batch.column("sums"))
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

        parts = self._map(run, "sums binary")
        if self.parts > DIRECT_SUMS:
            parts = parts.repartition(DIRECT_SUMS // 4).mapInArrow(add, "sums binary")
        total = sum(np.frombuffer(row.sums) for row in parts.toLocalIterator())
        cut = (sizes[0] + 1) ** 2
        tables = [part.reshape(n + 1, n + 1) for part, n in zip((total[:cut], total[cut:]), sizes)]
        return [(int(t[-1, -1]), t[-1, :-1], t[:-1, :-1]) for t in tables]


def _refit(labelled: list[np.ndarray], good: np.ndarray, pool: Pool, weights: list[np.ndarray],
           exchanges: list[Exchange]) -> tuple[list[np.ndarray], list[int]]:
    """The views' coefficients from labelled documents and those they were told about, by Newton's method, and the latter's numbers."""
    for _ in range(12):
        told, steps = pool.sums(weights, exchanges), []
        for view, w, (count, gradient, hessian) in zip(labelled, weights, told):
            x, share = with_bias(view), TAUGHT_WEIGHT * min(1.0, len(good) / max(1, count))
            p, penalty = probability(x @ w), np.append(np.full(len(w) - 1, RIDGE), 1e-3)
            steps.append(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + share * hessian + np.diag(penalty),
                                         x.T @ (p - good) + share * gradient + penalty * w))
        weights = [w - step for w, step in zip(weights, steps)]
        if max(np.abs(step).max() for step in steps) < 1e-2:
            break
    return weights, [count for count, _, _ in told]


def train(labelled: tuple[np.ndarray, np.ndarray], good: np.ndarray, pool: Callable[[], Pool]) -> Model:
    """Co-trains on the two views of labelled documents (``good``: 1 or 0) and of the documents without labels."""
    sizes = [view.shape[1] + 1 for view in labelled]
    if not 0 < good.sum() < len(good):  # nothing to tell apart: keep all, or reject all if all were bad
        bias = 3.0 if good.all() else -3.0
        return Model(np.zeros(sizes[0]), np.zeros(sizes[1]), np.zeros((2, 2)), np.array([0.0, 0.0, bias]))
    fitted = np.cumsum(good == 1) * (good == 1) % 3 + np.cumsum(good == 0) * (good == 0) % 3 > 0
    if not 0 < good[~fitted].sum() < (~fitted).sum():
        fitted = np.ones(len(good), bool)
    known = [view[fitted] for view in labelled]
    weights = [fit_logistic(view, good[fitted].astype(float), RIDGE) for view in known]
    others, exchanges, told = pool(), [], [0, 0]
    for _ in range(ROUNDS if others.count else 0):
        limits = others.limits(weights, exchanges, told, float(good.mean()))  # so that the mix of classes stays as labelled
        exchanges.append(Exchange(weights, limits))
        weights, told = _refit(known, good[fitted], others, weights, exchanges)
    check = ~fitted if (~fitted).any() else fitted
    raw = [with_bias(labelled[view][check]) @ weights[view] for view in (0, 1)]
    calibration = np.array([fit_logistic(r[:, None], good[check].astype(float), 0.1) for r in raw])
    calibrated = np.column_stack([r * c[0] + c[1] for r, c in zip(raw, calibration)])
    return Model(*weights, calibration, fit_logistic(calibrated, good[check].astype(float), 0.1))


def scores(model: Model, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
    """Per document the calibrated probability of each view and the joint one."""
    raw = with_bias(content) @ model.content, with_bias(metadata) @ model.metadata
    calibrated = np.column_stack([r * c[0] + c[1] for r, c in zip(raw, model.calibration)])
    return np.column_stack([probability(calibrated), probability(with_bias(calibrated) @ model.joint)])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", rows: int = TRAINING_ROWS) -> Model:
    """Trains on at most ``rows`` labelled documents and on all documents without a label.

    ``docs`` has text, lang and source, ``labels`` the id and the 0/1 label. Without any labels every
    document gets a high score.
    """
    known = docs.select(F.col(id_col).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"))
    ids = labels.withColumnRenamed(id_col, "doc_id")
    sample = labelled_sample(known, ids, label, rows)
    labelled = features(zip(*(sample.column(c).to_pylist() for c in ("text", "lang", "source")))) if sample.num_rows else tuple(
        view[:0] for view in features([("", "", "")]))
    return train(labelled, np.array(sample.column("label").to_pylist(), np.int64), lambda: Pool(known, ids))


def quality(text: Column, lang: Column, source: Column, model: Model) -> Column:
    """A struct of content, metadata and score, each the probability that the document is good."""
    @F.arrow_udf(SCORE_SCHEMA)
    def scored(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            found = [np.zeros((0, 3))]
            for at in range(0, len(columns[0]), 500):
                found.append(scores(model, *features(zip(*(c.slice(at, 500).to_pylist() for c in columns)))))
            yield pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T], names=["content", "metadata", "score"])

    return scored(text, lang.cast("string"), source.cast("string"))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", keep_from: float = KEEP_FROM) -> DataFrame:
    """(doc_id, content, metadata, score, keep), one row per row of ``docs``.

    Null and empty texts are scored as documents without words, a null language or source as a name of
    its own. Repeated rows get equal scores.
    """
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        quality(F.col("text"), F.col("lang"), F.col("source"), model).alias("found"))
            .select("doc_id", "found.*", (F.col("found.score") >= keep_from).alias("keep")))
