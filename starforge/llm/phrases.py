"""Collocations: phrases whose words follow each other far more often than chance, by language.

Frequent phrases are mined by partitioning. The corpus is dealt into shards, and each is mined on its own
at a support lowered in proportion to their number: a phrase that is frequent overall must reach that in
at least one shard. The phrases frequent in some shard are the candidates, and a last pass counts them over
all documents, as exact strings. Within a shard, a phrase is only looked at if the shorter phrases in it
are frequent. What earlier passes found frequent is handed on as a bitmap of fixed size; phrases that
share a place in it only cost time.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.storage import keep
from starforge.operators.lookup import lookup

SUPPORT = 100
MAX_WORDS = 5
TOP = 2000
# The support falls to a SHARDS-th of the whole in each, so more shards would let rare phrases pass. A
# shard is mined by as many tasks as its documents take.
SHARDS = 16
# 2 ** 27 bits: 16 MB, whatever the number of phrases.
BITMAP_BITS = 27
SEGMENT_BYTES = 4_000_000
HELD_PHRASES = 4_000_000
HELD_WORD_BYTES = 32_000_000
NO_LANGUAGE = "und"
STOP = b"."
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
CLEANED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + SEPARATORS, b"abcdefghijklmnopqrstuvwxyz" + STOP * len(SEPARATORS))
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> Iterator[list[bytes]]:
    """The words of a text in order, A-Z in lower case, with a full stop wherever phrases end.

    Long texts come in several lists, each cut where phrases end.
    """
    data = text.encode("utf-8").translate(CLEANED)
    at = 0
    while at < len(data):
        end = at + SEGMENT_BYTES
        if end < len(data):
            end = data.rfind(STOP, at, end) + 1 or data.find(STOP, end) + 1 or len(data)
        yield data[at:end].replace(STOP, b" . ").split()
        at = end


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """(lang, words) for all texts, those of a language joined while they are short."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            texts = defaultdict(list)
            for lang, text in zip(*(batch.slice(at, 256).column(name).to_pylist() for name in ("lang", "text"))):
                texts[lang].append(text)
            for lang, parts in texts.items():
                for words in words_of("\n".join(parts)):
                    yield lang, words


class Bitmap:
    """A set of 64-bit hashes of which only the top bits count; it may hold more than was put in."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - BITMAP_BITS)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1

    @classmethod
    def of(cls, hashes: DataFrame) -> Bitmap:
        """All values of the column phrase; the bits are put together by Spark."""
        place = F.shiftrightunsigned("phrase", 64 - BITMAP_BITS)
        bit = F.expr("shiftleft(1L, cast(place & 63 AS int))")
        rows = (hashes.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
                .agg(F.bit_or(bit).alias("bits")).toArrow())
        words = np.zeros(1 << BITMAP_BITS - 6, np.int64)
        words[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
        return cls(words.view(np.uint64))


class WordCodes(dict):
    """A hash for each frequent word and 0 for the others, remembered up to a number of bytes."""

    def __init__(self, frequent: Bitmap):
        self.bits, self.held = memoryview(frequent.words), 0

    def __missing__(self, word: bytes) -> int:
        code = word_hash(word)
        place = code >> 64 - BITMAP_BITS
        if word == STOP or not self.bits[place >> 6] >> (place & 63) & 1:
            code = 0
        self.held += len(word) + 100
        if self.held > HELD_WORD_BYTES:
            self.clear()
            self.held = len(word) + 100
        self[word] = code
        return code


def word_hash(word: bytes) -> int:
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(word, 42)  # as Spark's xxhash64


def phrase_hashes(codes: np.ndarray, starts: np.ndarray, size: int, lang: str) -> np.ndarray:
    """A hash of the ``size`` words from each start, in their order and language."""
    hashes = np.full(len(starts), word_hash(lang.encode()), np.uint64)
    for i in range(size):
        hashes = (hashes ^ codes[starts + i]) * MIX
        hashes ^= hashes >> np.uint64(32)
    return hashes * MIX


def _found(codes: np.ndarray, lang: str, sizes: range, known: list[Broadcast]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, starts, hashes) of the phrases worth counting: frequent words only, and none that has a
    shorter phrase in it that ``known`` leaves out (its bitmaps: for two words, for more)."""
    ok = codes != 0
    for size in range(2, sizes.stop):
        ok = ok[:-1] & ok[1:]
        starts = np.flatnonzero(ok)
        if not len(starts):
            return
        filters = known[:1] if size == 2 else known[1:]
        if filters or size in sizes:
            hashes = phrase_hashes(codes, starts, size, lang)
            if filters:
                kept = filters[0].value.has(hashes)
                starts, hashes = starts[kept], hashes[kept]
                ok = np.zeros(len(ok), bool)
                ok[starts] = True
            if size in sizes:
                yield size, starts, hashes


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, phrase, f): how often each word occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(Counter)
        for lang, words in _lists(batches):
            counts[lang].update(words)
            if sum(map(len, counts.values())) > HELD_PHRASES // 8:
                yield _counted(counts)
                counts.clear()
        yield _counted(counts)

    return docs.mapInArrow(run, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _counted(counts: dict[str, Counter]) -> pa.RecordBatch:
    for found in counts.values():
        found.pop(STOP, None)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang for lang, found in counts.items() for _ in range(len(found))], pa.string()),
         pa.array([p for found in counts.values() for p in found], pa.binary()).cast(pa.string()),
         pa.array([f for found in counts.values() for f in found.values()], pa.int64())], names=["lang", "phrase", "f"])


def mined(docs: DataFrame, sizes: range, words: Broadcast, known: list[Broadcast], support: int, shards: int) -> DataFrame:
    """(phrase): hashes of the phrases that reach ``support / shards`` in some shard.

    A phrase that stays below that in each shard stays below ``support`` in all, whatever their sizes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, codes_of = TaskContext.get().partitionId() % shards, WordCodes(words.value)
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(counts), shard, np.int32)), pa.array(hashes.view(np.int64)), pa.array(counts)],
                                              names=["shard", "phrase", "f"])

        for lang, tokens in _lists(batches):
            codes = np.fromiter(map(codes_of.__getitem__, tokens), np.uint64, len(tokens))
            for _, _, hashes in _found(codes, lang, sizes, known):
                held.append(hashes)
                size += len(hashes)
            if size > HELD_PHRASES:
                yield counted()
                held, size = [], 0
        if size:
            yield counted()

    counts = docs.mapInArrow(run, "shard int, phrase long, f long")
    return counts.groupBy("shard", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") * shards >= support).select("phrase")


def phrase_counts(docs: DataFrame, max_words: int, words: Broadcast, known: list[Broadcast]) -> DataFrame:
    """(lang, phrase, f): exact counts over all documents of the candidates in ``known``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes_of, counts = WordCodes(words.value), defaultdict(Counter)
        for lang, tokens in _lists(batches):
            codes = np.fromiter(map(codes_of.__getitem__, tokens), np.uint64, len(tokens))
            for size, starts, _ in _found(codes, lang, range(2, max_words + 1), known):
                counts[lang].update([b" ".join(tokens[at:at + size]) for at in starts.tolist()])
            if sum(map(len, counts.values())) > HELD_PHRASES // 8:
                yield _counted(counts)
                counts.clear()
        yield _counted(counts)

    return docs.mapInArrow(run, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def frequent(docs: DataFrame, support: int = SUPPORT, max_words: int = MAX_WORDS, shards: int = SHARDS,
             text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """((lang, phrase, f) of all words and phrases with at least ``support`` occurrences, (lang, n) of all words)."""
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    send = docs.sparkSession.sparkContext.broadcast
    counted = keep(word_counts(docs), "word-counts")
    words = counted.where(F.col("f") >= support)
    word_set = send(Bitmap.of(words.select(F.xxhash64("phrase").alias("phrase"))))
    known = []
    for sizes in (range(2, 3), range(3, max_words + 1)):
        known.append(send(Bitmap.of(mined(docs, sizes, word_set, known, support, shards))))
    phrases = phrase_counts(docs, max_words, word_set, known).where(F.col("f") >= support)
    totals = keep(counted.groupBy("lang").agg(F.sum("f").alias("n")), "word-totals")
    return keep(words.union(phrases), "frequent-phrases"), totals


def collocations(docs: DataFrame, support: int = SUPPORT, max_words: int = MAX_WORDS, top: int = TOP, shards: int = SHARDS,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to ``max_words`` words and ``a`` occurrences, at least ``support``, overlapping ones
    included; it never reaches over a line break or one of ``.,;:!?``. Cut in two, its parts have l and r
    occurrences, and the score is 1000 a n / (l r), rounded down, for n words in all: how much more often
    the parts meet than by chance. The weakest cut counts, the first one of equals. Phrases that always
    occur within a longer one are left out. Ranked by score, then a, then the phrase in byte order.

    A null text has no words, a null language is ``und``, and repeated rows count as often as they occur.
    No documents, or none with frequent phrases, give no rows.
    """
    counts, totals = frequent(docs, support, max_words, shards, text_col, lang_col)
    size = F.size(F.split("phrase", " "))
    phrases = counts.select("lang", "phrase", F.col("f").alias("a"), size.alias("size")).where("size > 1")

    def part(words: str) -> Column:
        return F.expr(f"substring_index(phrase, ' ', {words})")

    inner = F.explode(F.array(part("size - 1"), part("1 - size")))
    longer = phrases.where("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    phrases = phrases.join(longer, ["lang", "phrase"], "left").where("within IS NULL OR within < a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part("k").alias("left"), part("k - size").alias("right"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    cuts = lookup(cuts, totals, "lang", how="inner")
    wide = "cast({} AS decimal(19, 0))"
    score = F.expr(f"(cast(1000 AS decimal(4, 0)) * {wide} * {wide}) div ({wide} * {wide})".format("a", "n", "l", "r"))
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r", "n")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
