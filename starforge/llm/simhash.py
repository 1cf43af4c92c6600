"""Near-duplicate documents by SimHash fingerprints, compared as bit planes.

Two 64-bit fingerprints link if they differ in at most a few bits. Cut into more groups of bits than
may differ, linked fingerprints agree in several groups, so only fingerprints with equal groups are
compared. A block of fingerprints is stored vertically: one plane per bit position, one column per
fingerprint. Comparing with a fingerprint takes a plane at a time and adds the differing columns into
binary counters, 64 columns at once; a block is abandoned as soon as all its columns are past the
distance. Equal fingerprints are joined before anything is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.components import components
from starforge.llm.storage import keep, texts

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Most fingerprints that one task compares at once; larger groups are compared in parts.
BLOCK = 8192
ONES = np.uint64(0xFFFF_FFFF_FFFF_FFFF)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words.

    Words are runs of anything but ASCII white space, A-Z in lower case. A bit is set if it is in
    over half of the shingles' XXH64 values. A text with fewer words is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, last)
    counts = np.zeros(64, np.int64)
    for at in range(0, last, 65_536):
        part = hashes[at:at + 65_536]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > last).tolist())


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, fingerprint), one row per row of ``docs``; the bits are those of a signed number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))],
                                             names=["doc_id", "text_hash", "fingerprint"])

    return (texts(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
            .mapInArrow(run, "doc_id long, text_hash long, fingerprint long"))


def _planes(values: np.ndarray) -> np.ndarray:
    """64 rows of bits, a row per bit position, 64 fingerprints to a number."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def near_columns(planes: np.ndarray, values: np.ndarray, query: np.ndarray, block: np.ndarray,
                 max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which columns of a block come near to a value, for pairs of value index and block of 64 columns.

    Every pair has binary counters, one per column, themselves stored as planes. A counter that
    passes ``max_bits`` overflows and is marked for good. Pairs whose columns are all marked are
    abandoned every few planes; the others are returned with the bits of their near columns.
    """
    width = (max_bits + 1).bit_length()
    counters = [np.full(len(query), ONES if (2 ** width - 1 - max_bits) >> i & 1 else 0, np.uint64) for i in range(width)]
    past = np.zeros(len(query), np.uint64)
    for bit in range(64):
        flip = np.where(values >> np.uint64(bit) & np.uint64(1), ONES, np.uint64(0))
        carry = planes[bit][block] ^ flip[query]
        for i in range(width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        past |= carry
        if bit >= 2 * max_bits and bit % 4 == 3:
            live = past != ONES
            query, block, past, counters = query[live], block[live], past[live], [c[live] for c in counters]
    live = past != ONES
    return query[live], block[live], ~past[live]


def _low_bits(count: np.ndarray) -> np.ndarray:
    """Numbers with the lowest ``count`` (0 to 64) bits set."""
    return np.where(count > 63, ONES, (np.uint64(1) << np.minimum(count, 63).astype(np.uint64)) - np.uint64(1))


def local_links(values: np.ndarray, sizes: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links within consecutive runs of ``values`` that connect what all near pairs of a run would.

    ``sizes`` has the length of each run of distinct unsigned values. A connected group of n values
    gets n - 1 links, all from the one it was first reached from.
    """
    planes, ends = _planes(values), np.cumsum(sizes)
    begin, end = np.repeat(ends - sizes, sizes), np.repeat(ends, sizes)
    counts = (end - 1) // 64 - begin // 64 + 1
    found = []
    for at in range(0, len(values), 512):
        n = counts[at:at + 512]
        query = np.repeat(np.arange(at, at + len(n)), n)
        block = begin[query] // 64 + np.arange(len(query)) - np.repeat(np.cumsum(n) - n, n)
        query, block, bits = near_columns(planes, values, query, block, max_bits)
        low, high = np.clip(begin[query] - 64 * block, 0, 64), np.clip(end[query] - 64 * block, 0, 64)
        found.append((query, block, bits & _low_bits(high) & ~_low_bits(low)))
    query, block, bits = (np.concatenate(parts) for parts in zip(*found))
    first = np.searchsorted(query, np.arange(len(values) + 1))
    waiting, links = np.bincount(query, np.bitwise_count(bits), len(values)) > 1, []
    for seed in np.flatnonzero(waiting):
        front = [seed] if waiting[seed] else []
        waiting[seed] = False
        while len(front):
            rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in front])
            blocks, at = np.unique(block[rows], return_inverse=True)
            reached = np.zeros(len(blocks), np.uint64)
            np.bitwise_or.at(reached, at, bits[rows])
            at, column = np.nonzero(np.unpackbits(reached.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            front = 64 * blocks[at] + column
            front = front[waiting[front]]
            waiting[front] = False
            links += [(int(values[seed]), int(values[i])) for i in front]
    return links


def _shared_keys(value: Column, max_bits: int) -> Column:
    """Keys of which two fingerprints within ``max_bits`` share at least one.

    The bits fall into two groups more than may differ; each pair of groups, with its number, is a key.
    """
    count = max_bits + 2
    cuts = [64 * i // count for i in range(count + 1)]
    groups = [F.shiftrightunsigned(value, a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(cuts, cuts[1:])]
    return F.array(*[F.struct(F.lit(n).alias("pair"), groups[a].alias("left"), groups[b].alias("right"))
                     for n, (a, b) in enumerate(combinations(range(count), 2))])


def links(distinct: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """(a, b): links between values of ``distinct`` (fingerprint) that connect all that lie near each other.

    A key's fingerprints are compared together. Where there are more than ``block``, they are dealt
    into parts, and every two parts are compared together.
    """
    keyed = distinct.select("fingerprint", F.explode(_shared_keys(F.col("fingerprint"), max_bits)).alias("key"))
    # Fewer keys than fingerprints / block * number of keys each can be this large.
    large = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
             .select("key", F.ceil(F.col("n") * 2 / block).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    dealt = (keyed.join(F.broadcast(large), "key", "left").select("fingerprint", "key", own.alias("own"), parts.alias("parts"))
             .select("fingerprint", "key", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")))
    together = (dealt.groupBy("key", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
                .agg(F.collect_list("fingerprint").alias("values")).where(F.size("values") > 1).select("values"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("values")
            found = local_links(values.flatten().to_numpy().view(np.uint64), values.value_lengths().to_numpy(), max_bits) if len(values) else []
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return together.mapInArrow(run, "a long, b long").distinct()


def groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint as 16 hexadecimal digits, component_id, component, text_hash), a row per row of ``docs``.

    ``component_id`` is the least doc_id that can be reached over fingerprints at most ``max_bits``
    apart, the document's own included; ``component`` is the least fingerprint (as a signed number) that
    can, and ``text_hash`` tells apart rows that share an id. Null and empty texts have fingerprint zero and link like any
    other. Repeated rows stay, with equal results.
    """
    marked = keep(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    joined = components(links(first.select("fingerprint"), max_bits)).withColumnRenamed("id", "fingerprint")
    grouped = first.join(joined, "fingerprint", "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    known = grouped.join(least, "component").select("fingerprint", "component", "component_id")
    return (marked.join(known, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "component", "text_hash"))
