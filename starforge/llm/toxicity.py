"""Toxicity of texts by a support vector machine with a subsequence kernel.

Two words are alike as far as they share subsequences of four letters, gaps allowed at a discount, so
an insult with letters added, dropped or parted by signs or spaces stays near the plain one. A sentence is
compared through its words. The kernel is reduced to its values against a number of landmark words
(Nyström), in which a linear machine is trained. Labels mark documents, not sentences: of a toxic
document the most toxic sentence is the positive example, picked anew after each fit.

The trained machine is a sum over words, so a word's share is worked out once and remembered. A document's probability comes from its most toxic sentences.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.linear import fit_logistic, fit_svm, labelled_sample, probability
from starforge.llm.storage import texts

# Most labelled documents that the machine is trained on, half of each class.
TRAINING_ROWS = 2400
LANDMARKS = 384
LETTERS, SPAN, GAP_DISCOUNT = 4, 6, 0.5
# The likeness of two words, 0 to 1, is raised to this power; below the least likeness it counts as none.
POWER, LEAST_LIKENESS = 2, 0.4
SENTENCE_WORDS = 8
TOP_SENTENCES = 3
# Sentences taken from each clean document, and the price of a sentence on the wrong side.
CLEAN_SENTENCES, COST = 12, 0.3
TOXIC_FROM = 0.7
SLOT_BITS = 20
REMEMBERED_WORDS = 600_000
SPACED = re.compile(r"(?<!\S)\w(?:\s\w){3,}(?!\S)")
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[str]:
    """The words of a text in lower case; letters that stand alone in a row are one word."""
    return SPACED.sub(lambda run: "".join(run[0].split()), text.lower()).split()


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word index, slot, weight) of each subsequence of letters and digits within a short span.

    Words are taken in lower case, other signs left out, their beginning and end marked. A word's
    weights are scaled to length one.
    """
    plain = ["\x02" + ("".join(filter(str.isalnum, w)) if not w.isalnum() else w) + "\x03" for w in words]
    codes = np.frombuffer("".join(plain).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) & np.uint64(0xFFFF)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, plain), np.int64, len(plain)))
    owners, slots, weights = [], [], []
    for rest in combinations(range(1, SPAN), LETTERS - 1):
        size = len(codes) - rest[-1]
        if size <= 0:
            continue
        same = np.flatnonzero(owner[:size] == owner[rest[-1]:])
        key = codes[same]
        for offset in rest:
            key = key << np.uint64(16) | codes[same + offset]
        key = (key ^ key >> np.uint64(31)) * MIX
        owners.append(owner[same])
        slots.append((key >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
        weights.append(np.full(len(same), GAP_DISCOUNT ** (rest[-1] + 1 - LETTERS)))
    if not owners:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    # Equal subsequences of a word count together, before its weights are scaled.
    both, place = np.unique(np.concatenate(owners) << SLOT_BITS | np.concatenate(slots), return_inverse=True)
    word, slot, weight = both >> SLOT_BITS, both & (1 << SLOT_BITS) - 1, np.bincount(place, np.concatenate(weights))
    return word, slot, weight / np.sqrt(np.bincount(word, weight ** 2, len(words)))[word]


class Landmarks:
    """The kernel's values between words and the landmark words."""

    def __init__(self, marks: list[str]):
        mark, slot, weight = subsequences(marks)
        order = np.argsort(slot, kind="stable")
        self.count, self.mark, self.weight = len(marks), mark[order], weight[order]
        # The landmarks with a given subsequence lie between two places of these lists.
        self.first = np.searchsorted(slot[order], np.arange((1 << SLOT_BITS) + 1)).astype(np.int32)
        self.most = np.zeros(1 << SLOT_BITS, np.float32)
        np.maximum.at(self.most, slot, weight)

    def values(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the words that are near a landmark, and their kernel values, a row per word.

        Words for which the sum over subsequences stays below ``LEAST_LIKENESS`` even with the best landmark
        for each need no closer look.
        """
        word, slot, weight = subsequences(words)
        share = weight * self.most[slot]
        near = np.bincount(word, share, len(words)) >= LEAST_LIKENESS
        use = near[word] & (share > 0)
        own = np.flatnonzero(near)
        row, slot, weight = (np.cumsum(near) - 1)[word[use]], slot[use], weight[use]
        count = self.first[slot + 1] - self.first[slot]
        at = np.arange(count.sum()) + np.repeat(self.first[slot] - np.cumsum(count) + count, count)
        likeness = np.bincount(np.repeat(row, count) * self.count + self.mark[at], np.repeat(weight, count) * self.weight[at],
                               len(own) * self.count).reshape(len(own), self.count)
        likeness[likeness < LEAST_LIKENESS] = 0
        near = likeness.any(1)
        return own[near], likeness[near] ** POWER


class Machine(NamedTuple):
    """Landmark words with their weights, the bias, and how the top sentences make a probability."""

    marks: list[str]
    weights: np.ndarray
    bias: float
    scale: np.ndarray


def _sums(values: np.ndarray) -> np.ndarray:
    """Sums over the sentences of a document, from the values of its words; one of nothing without words."""
    return np.add.reduceat(values, np.arange(0, len(values), SENTENCE_WORDS)) if len(values) else np.zeros((1, *values.shape[1:]))


def _top(shares: np.ndarray, bias: float) -> np.ndarray:
    return -np.sort(-np.concatenate([_sums(shares), np.zeros(TOP_SENTENCES)]))[:TOP_SENTENCES] + bias


class Scorer:
    def __init__(self, machine: Machine, landmarks: Landmarks | None = None):
        self.machine, self.landmarks = machine, landmarks or Landmarks(machine.marks)
        self.words: dict[str, float] = {}

    def _learn(self, words: list[str]) -> None:
        self.words.update(dict.fromkeys(words, 0.0))
        for at in range(0, len(words), 1000):
            own, values = self.landmarks.values(words[at:at + 1000])
            self.words.update(zip([words[at + i] for i in own], (values @ self.machine.weights).tolist()))

    def top_sentences(self, text: str) -> np.ndarray:
        """The highest sentence scores, in falling order; where there are fewer, that of an empty one."""
        words, known = words_of(text), self.words
        if new := [w for w in words if w not in known]:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                new = words
            self._learn(list(dict.fromkeys(new)))
        return _top(np.fromiter(map(known.__getitem__, words), np.float64, len(words)), self.machine.bias)

    def score(self, text: str) -> float:
        return float(probability(self.top_sentences(text) @ self.machine.scale[:-1] + self.machine.scale[-1]))


_scorers: dict[bytes, Scorer] = {}


def scorer(machine: Machine) -> Scorer:
    """The machine's scorer in this Python worker, so that the words it remembers serve all its tasks."""
    key = pickle.dumps(tuple(machine))
    if key not in _scorers:
        _scorers.clear()
        _scorers[key] = Scorer(machine)
    return _scorers[key]


def train(texts_: list[str], toxic: np.ndarray, landmarks: int = LANDMARKS) -> Machine:
    """The machine for labelled texts. Without both classes among them it gives every text their share."""
    share = float(np.clip(toxic.mean(), 0.01, 0.99)) if len(toxic) else 0.5
    constant = Machine([], np.zeros(0), 0.0, np.array([0.0] * TOP_SENTENCES + [np.log(share / (1 - share))]))
    if not 0 < toxic.sum() < len(toxic):
        return constant
    vocabulary: dict[str, int] = {}
    tokens = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words_of(text)], np.int32) for text in texts_]
    seen = {label: np.zeros(len(vocabulary)) for label in (0, 1)}
    for ids, label in zip(tokens, toxic):
        seen[int(label)][np.unique(ids)] += 1
    # Landmarks are mostly words that mark toxic documents, and some common words of the others.
    marked = np.log((seen[1] + 0.5) / (toxic.sum() + 1)) - np.log((seen[0] + 0.5) / ((1 - toxic).sum() + 1))
    order = np.concatenate([np.argsort(-marked * np.sqrt(seen[1]), kind="stable")[:landmarks * 3 // 4],
                            np.argsort(-seen[0], kind="stable")[:landmarks // 4]])
    names = list(vocabulary)
    marks = [names[i] for i in dict.fromkeys(order.tolist())]

    kernel = Landmarks(marks)
    own, values = kernel.values(marks)
    if not len(own):
        return constant
    between = np.zeros((len(marks), len(marks)))
    between[own] = values
    size, turn = np.linalg.eigh((between + between.T) / 2)
    good = size > 1e-3 * size[-1]
    whiten = (turn[:, good] / np.sqrt(size[good])).astype(np.float32)
    # Words near no landmark share the first row.
    place, count = np.zeros(len(names), np.int32), 1
    mapped = np.zeros((len(names) + 1, whiten.shape[1]), np.float32)  # takes memory only where it is filled
    for at in range(0, len(names), 1000):
        own, values = kernel.values(names[at:at + 1000])
        place[at + own] = count + np.arange(len(own))
        mapped[count:count + len(own)] = values.astype(np.float32) @ whiten
        count += len(own)
    mapped = mapped[:count]

    def sentence(ids: np.ndarray, at: int) -> np.ndarray:
        return mapped[place[ids[at * SENTENCE_WORDS:(at + 1) * SENTENCE_WORDS]]].sum(0)

    random, guide = np.random.default_rng(5), np.maximum(marked, 0) * (seen[1] >= 3)
    some_clean = {i: np.stack([sentence(ids, at) for at in random.permutation(max(1, -(-len(ids) // SENTENCE_WORDS)))[:CLEAN_SENTENCES]])
                  for i, ids in enumerate(tokens) if not toxic[i]}

    def fitted(documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The machine's coefficients, and the share of each kind of word in a sentence's score."""
        clean = np.concatenate([some_clean[i] for i in documents if not toxic[i]])
        bags = [tokens[i] for i in documents if toxic[i]]
        value = guide
        for _ in range(4):
            picked = np.stack([sentence(ids, int(_sums(value[ids]).argmax())) for ids in bags])
            w = fit_svm(np.concatenate([picked, clean]), np.arange(len(picked) + len(clean)) < len(picked), COST)
            value = (mapped @ w[:-1])[place]
        return w, value

    # Each half of the documents is scored by a machine that has not seen it; that calibrates the one trained on all.
    half = np.where(toxic == 1, np.cumsum(toxic == 1), np.cumsum(toxic == 0)) % 2
    top = np.zeros((len(tokens), TOP_SENTENCES))
    for side in (0, 1):
        inside = np.flatnonzero(half == side)
        if len(set(toxic[inside].tolist())) < 2:
            return constant
        w, value = fitted(inside)
        for i in np.flatnonzero(half != side):
            top[i] = _top(value[tokens[i]], w[-1])
    w, _ = fitted(np.arange(len(tokens)))
    return Machine(marks, whiten @ w[:-1], float(w[-1]), fit_logistic(top, toxic.astype(float), 0.1))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
        rows: int = TRAINING_ROWS) -> Machine:
    """Trains on at most ``rows`` labelled documents; ``labels`` has the id and the 0/1 label."""
    known = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = labelled_sample(known, labels.withColumnRenamed(id_col, "doc_id"), label, rows, per_class=True)
    return train(sample.column("text").to_pylist(), np.array(sample.column("label").to_pylist(), np.int64))


def toxicity(text: Column, machine: Machine) -> Column:
    """The probability (0 to 1) that a whole text is toxic. A null text counts as empty."""
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = scorer(machine)
        for batch in batches:
            yield pa.array([own.score(text.as_py() or "") for text in batch], pa.float64())

    return scored(text)


def score(docs: DataFrame, machine: Machine, id_col: str = "doc_id", text_col: str = "text",
          toxic_from: float = TOXIC_FROM) -> DataFrame:
    """(doc_id, score, predicted), one row per row of ``docs``; predicted is 1 from ``toxic_from`` on."""
    return (texts(docs, id_col, text_col).select("doc_id", toxicity(F.col("text"), machine).alias("score"))
            .select("doc_id", "score", (F.col("score") >= toxic_from).cast("int").alias("predicted")))
