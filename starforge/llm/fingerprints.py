"""Fingerprints of documents as sums of wide vectors hashed from their paragraphs.

A text is the multiset of its paragraphs (lines). Each paragraph has a vector of 32-bit numbers, and
a document's fingerprint is their sum modulo 2**32. It does not depend on the paragraphs' order, and
adding or removing a paragraph adds or subtracts its vector, without the rest of the text. The first
numbers come from a cryptographic hash of the whole paragraph and tell texts apart. The others count
hashed runs of its bytes with random signs, so that the angle between two fingerprints shows how much
two documents share. Paragraphs too short for such a run are counted by shorter ones.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.storage import texts

IDENTITY_LANES, LIKENESS_LANES = 16, 128
# Bytes of a run, and of a run in lines that are shorter than the first.
RUN, SHORT_RUN = 16, 4
CHUNK = 1 << 16
NEIGHBOUR_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                    "near_edited double, near_next double")
# Odd multipliers that mix the bytes of a run.
MIX = tuple(np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


def _signed(mixed: np.ndarray) -> np.ndarray:
    counts = np.bincount((mixed >> np.uint64(56)).astype(np.int64), minlength=2 * LIKENESS_LANES)
    return counts[::2] - counts[1::2]


def _run_counts(data: np.ndarray) -> np.ndarray:
    """Signed counts per lane of the runs of ``RUN`` bytes that lie within one line."""
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view(np.uint64).ravel()
    mixed = words[:-8] * MIX[0] ^ words[8:] * MIX[1]
    mixed = (mixed ^ mixed >> np.uint64(29)) * MIX[2]
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    return _signed(mixed[breaks[RUN:] == breaks[:-RUN]])


def _short_run_counts(data: np.ndarray) -> np.ndarray:
    """Signed counts per lane of the runs of ``SHORT_RUN`` bytes in lines with several breaks between them.

    A run takes in one break before or behind its line; only that of a single byte takes in more.
    """
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, SHORT_RUN)).view(np.uint32).ravel()
    first, second, third, last = (data[i:len(data) - SHORT_RUN + 1 + i] == 10 for i in range(SHORT_RUN))
    mixed = words[~(first & second) & (first | ~(third & last))].astype(np.uint64) * MIX[0]
    return _signed((mixed ^ mixed >> np.uint64(29)) * MIX[2])


def fingerprint(text: str) -> np.ndarray:
    """The sum of the paragraphs' vectors, of ``IDENTITY_LANES`` and ``LIKENESS_LANES`` unsigned numbers."""
    data = text.encode("utf-8")
    lines = data.split(b"\n")
    digests = b"".join(hashlib.blake2b(line).digest() for line in lines)
    identity = np.frombuffer(digests, "<u4").reshape(-1, IDENTITY_LANES).sum(0, dtype=np.uint32)
    # Between short lines stand so many line breaks that no run touches two of them.
    short = (b"\n" * (SHORT_RUN - 1)).join([b"", *[line for line in lines if 0 < len(line) < RUN], b""])
    likeness = np.zeros(LIKENESS_LANES, np.int64)
    for part, run, counts in ((data, RUN, _run_counts), (short, SHORT_RUN, _short_run_counts)):
        values = np.frombuffer(part, np.uint8)
        for at in range(0, len(values) - run + 1, CHUNK):
            likeness += counts(values[at:at + CHUNK + run - 1])
    return np.concatenate([identity, likeness.astype(np.uint32)])


def edited(known: np.ndarray, text: str, cut: int, new: str) -> tuple[str, np.ndarray]:
    """``text`` with everything from ``cut`` on replaced by ``new``, and its fingerprint.

    Only the paragraphs that change are hashed: their vectors are taken off ``known`` and the new ones added.
    """
    line = text.rfind("\n", 0, cut) + 1
    return text[:cut] + new, known - fingerprint(text[line:]) + fingerprint(text[line:cut] + new)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of byte runs two documents have in common, estimated; 1 for equal fingerprints, 0 for unrelated ones."""
    if np.array_equal(a, b):
        return 1.0
    x, y = (v[IDENTITY_LANES:].view(np.int32).astype(np.float64) for v in (a, b))
    size = np.sqrt(x @ x) * np.sqrt(y @ y)
    return float(min(1.0, max(0.0, x @ y / size))) if size else 0.0


def written(value: np.ndarray) -> str:
    return base64.b64encode(value.astype("<u4").tobytes()).decode("ascii")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint), one row per row of ``docs``. A null text counts as empty, which is one empty paragraph."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [written(fingerprint(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], names=["doc_id", "fingerprint"])

    return texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, fingerprint string")


def _place(value: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are at most ``value``, by binary search."""
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    numbers = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0),
                       lambda at, step: F.when(F.coalesce(F.get(numbers, at + step - 1) <= value, F.lit(False)), at + step).otherwise(at))


def in_order(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """(part, follows, doc_id, text): the texts dealt into ranges of ascending doc_id, sorted within each.

    Behind each range stands, marked ``follows``, the first document of the next one (behind the last
    range, the first of all), so every document meets its successor. Rows with equal doc_id are
    ordered by a hash of the text; an id that fills several ranges is split by that hash. Null ids
    come first.
    """
    spark = docs.sparkSession
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-2 ** 63)).alias("at"), F.xxhash64("text").alias("tie"))
    cuts = rows.agg(F.percentile_approx("at", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or []
    last = {cut: i for i, cut in enumerate(cuts)}
    often = {i + 1: cuts.count(cut) for cut, i in last.items() if cuts.count(cut) > 1}
    part = _place(F.col("at"), cuts).cast("long") * F.lit(parts + 1)
    if often:  # hot ids: the range that begins with one, its hash values cut into as many parts as it filled ranges
        places = F.create_map(*[F.lit(x) for i, n in often.items() for x in (cuts[i - 1], n)])
        begins = F.create_map(*[F.lit(x) for i, n in often.items() for x in (i, n)])
        share = F.shiftrightunsigned(F.col("tie").bitwiseXOR(F.lit(-2 ** 63)), 1) / F.lit(2.0 ** 63)
        times = F.try_element_at(places, F.col("at"))
        part = part + F.coalesce(F.floor(share * times), F.try_element_at(begins, _place(F.col("at"), cuts)), F.lit(0))
    rows = rows.withColumn("part", part)
    order = Window.orderBy("part")
    starts = rows.groupBy("part").agg(F.min(F.struct("at", "tie")).alias("first"))
    # One row per range: the first document of each, and the range that it follows.
    heads = starts.select("first.*", F.coalesce(F.lag("part").over(order), F.max("part").over(Window.partitionBy())).alias("part"))
    following = rows.drop("part").join(F.broadcast(heads), ["at", "tie"]).withColumn("follows", F.lit(True))
    return (rows.withColumn("follows", F.lit(False)).unionByName(following).repartition("part")
            .sortWithinPartitions("part", "follows", "at", "tie").select("part", "follows", "doc_id", "text"))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in NEIGHBOUR_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    held, out = None, []

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)

    for batch in batches:
        for part, follows, doc_id, text in zip(*(batch.column(i) for i in range(4))):
            part, follows, doc_id, text = part.as_py(), follows.as_py(), doc_id.as_py(), text.as_py()
            if follows and (held is None or held[0] != part):
                continue  # a further copy of the row behind a range
            own = fingerprint(text)
            if held is not None and held[0] == part:
                _, before, old, known = held
                n = len(old)
                new_text, new = edited(known, old, n - n // 4, text[:n // 4])
                out.append((before, n, hashlib.sha256(new_text.encode("utf-8")).hexdigest(), written(known), written(new),
                            likeness(known, new), likeness(known, own)))
            held = None if follows else (part, doc_id, text, own)
            if len(out) == 1000:
                yield batch_of(out)
                out = []
    if out:
        yield batch_of(out)


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", parts: int | None = None) -> DataFrame:
    """Fingerprints of every text and of an edited one, with what they show of the two texts' likeness.

    The edit replaces the last quarter of the characters by the first as many of the next document
    by doc_id (all of it, if shorter; behind the last comes the first). Columns: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (0 to 1: likeness to
    the edited text and to the next document). A null text counts as empty. A single document is its
    own next one; none give an empty result. Repeated rows stay.
    """
    return in_order(texts(docs, id_col, text_col), parts).mapInArrow(_edits, NEIGHBOUR_SCHEMA)
