"""Removal of passages that occur earlier in the corpus, within a document or in another one.

Every string of LENGTH bytes is looked up, without writing them all: each is filed under its anchor, the
8-byte pair in it with the least hash, and the text on the longer side of it. Neighbouring strings mostly
share both, so a document falls into pieces of some 30 strings, and equal strings always lie under equal
anchors. A few common words don't bring different passages together, however many documents use them.
Pieces that are equal as a whole need no closer look. Only where different pieces share an anchor do their
texts come together, and their suffixes are sorted (see ``suffix_sort``), which puts equal strings side by side.

An anchor with very many pieces is dealt to several tasks. What is then first within its task is compared
once more with the firsts of the other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.storage import keep, texts
from starforge.llm.suffix_sort import Suffixes

LENGTH = 100
ANCHOR = 16
# Every string holds this many bytes before its anchor, or as many after it.
BESIDE = (LENGTH - ANCHOR) // 2
# Long texts are cut into overlapping segments of this size, short ones handled together.
SEGMENT_BYTES = 1_000_000
# Text whose suffixes are sorted at once; its hashes should fit in a processor's cache.
BLOCK_BYTES = 300_000
# Anchors with a larger share of the pieces, judged by one document in SAMPLE_STEP, are dealt to
# HOT_PARTS tasks. That steers only where pieces go; at most 1 / HOT_SHARE anchors can have that share.
HOT_SHARE = 1e-4
SAMPLE_STEP = 64
HOT_PARTS = 1024
VERSION_BITS = 48
POSITION = (1 << VERSION_BITS) - 1
MIX = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
PIECES_SCHEMA = "anchor long, digest long, doc_id long, place long, shape int"
RUNS_SCHEMA = "doc_id long, place long, strings int, digest binary"


def _anchors(data: np.ndarray | bytes, strings: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string start the position of its anchor, and a hash for each position."""
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = eights[:-ANCHOR + 8] * MIX[0]
    hashes ^= hashes >> np.uint64(32)
    hashes = (hashes + eights[ANCHOR - 8:]) * MIX[1]
    hashes ^= hashes >> np.uint64(29)
    hashes *= MIX[2]
    # Positions fit in the low bits, so the least value also names the first place of the least hash.
    low = np.uint64((1 << 23) - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width, window = 1, LENGTH - ANCHOR + 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:strings], least[window - width:window - width + strings])
    return (least[:strings] & low).astype(np.int64), hashes


def _keys(hashes: np.ndarray, at: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A hash of the anchors at ``at`` with the BESIDE bytes before (where ``before``) or after them."""
    keys, step = hashes[at] + before, np.where(before, -1, 1)
    for far in (BESIDE // 3, BESIDE * 2 // 3, BESIDE):
        keys = (keys ^ (keys >> np.uint64(31))) * MIX[1] + hashes[at + step * far]
    return (keys ^ (keys >> np.uint64(29))) * MIX[2]


def _pieces(batches: Iterator[pa.RecordBatch], hot: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pieces of documents; those known to be repeated here, joined into runs, have no digest."""
    from xxhash import xxh3_64_intdigest

    for batch in batches:
        rows = sorted({(doc, version): text for doc, version, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "version", "text")))}.items())
        buffer, docs, places, ends, size = [], [], [], [], 0

        def flush() -> pa.RecordBatch:
            data = b"".join(buffer)
            strings = len(data) - LENGTH + 1
            anchors, hashes = _anchors(data, strings)
            bounds = np.array(ends)
            sizes = np.diff(np.r_[0, bounds])
            inside = np.ones(strings + LENGTH, bool)
            inside[(bounds[:, None] - np.arange(1, LENGTH)).ravel()] = False
            inside = inside[:strings]
            before = anchors - np.arange(strings) >= BESIDE
            edge = np.r_[True, (anchors[1:] != anchors[:-1]) | (before[1:] != before[:-1]) | (inside[1:] != inside[:-1]), True]
            edges = np.flatnonzero(edge)
            begin, end = edges[:-1], edges[1:]
            begin, end = begin[inside[begin]], end[inside[begin]]
            digests = np.fromiter((xxh3_64_intdigest(data[a:b]) for a, b in zip(begin.tolist(), (end + LENGTH - 1).tolist())), np.uint64, len(begin))
            repeated = np.ones(len(begin), bool)
            repeated[np.unique(digests, return_index=True)[1]] = False
            segment = np.searchsorted(bounds, begin, "right")
            # Runs of repeated pieces that touch become one.
            head = ~(repeated & np.r_[False, repeated[:-1] & (end[:-1] == begin[1:])])
            heads = np.flatnonzero(head)
            last = np.r_[heads[1:], len(begin)] - 1
            begin, end, digests, repeated, segment = begin[heads], end[last], digests[heads], repeated[heads], segment[heads]
            at = anchors[begin]
            groups = _keys(hashes, at, before[begin]) & ~np.uint64(1)
            if len(hot):
                split = np.isin(groups, hot)
                groups[split] = ((groups[split] ^ (digests[split] % np.uint64(HOT_PARTS))) * MIX[0]) | np.uint64(1)
            place = np.array(places)[segment] + begin - (bounds - sizes)[segment]
            groups[repeated] = (place[repeated].astype(np.uint64) ^ digests[repeated]) * MIX[1]  # need no company
            shape = ((end - begin) << 7 | (at - begin) * ~repeated).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array(groups.view(np.int64)), pa.array(digests.view(np.int64), mask=repeated), pa.array(np.array(docs, np.int64)[segment]),
                 pa.array(place), pa.array(shape)], names=["anchor", "digest", "doc_id", "place", "shape"])

        for (doc, version), text in rows:
            data = text.encode("utf-8")
            for at in range(0, len(data) - LENGTH + 1, SEGMENT_BYTES):
                part = data[at:at + SEGMENT_BYTES + LENGTH - 1]
                buffer.append(part)
                docs.append(doc)
                places.append((version << VERSION_BITS) + at)
                size += len(part)
                ends.append(size)
                if size >= SEGMENT_BYTES:
                    yield flush()
                    buffer, docs, places, ends, size = [], [], [], [], 0
        if size:
            yield flush()


def _sorted_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that occur earlier under the same anchor, from pieces sorted by anchor.

    Strings without a digest are repeated. Where other tasks or blocks hold more pieces of an anchor, the
    first of each string comes with a digest, to be compared with theirs.
    """
    held, size, cut = [], 0, None
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            held.append(part)
            size += part.column("text").nbytes
            if size >= BLOCK_BYTES:
                rows = pa.Table.from_batches(held).combine_chunks()
                anchors = rows.column("anchor").to_numpy()
                begin = int(np.searchsorted(anchors, anchors[-1]))
                if begin == 0:
                    cut, begin = anchors[-1], len(anchors)
                yield _repeated(rows.slice(0, begin), cut)
                rest = rows.slice(begin)
                held, size = rest.to_batches(), rest.column("text").nbytes if len(rest) else 0
    if held:
        yield _repeated(pa.Table.from_batches(held), cut)


def _repeated(rows: pa.Table, cut: int | None) -> pa.RecordBatch:
    from xxhash import xxh3_128_digest

    pieces = rows.column("text").to_pylist()
    data = b"".join(pieces)
    anchors, docs, places, shapes = (rows.column(c).to_numpy() for c in ("anchor", "doc_id", "place", "shape"))
    counts, offsets = shapes >> 7, np.cumsum([0] + [len(p) for p in pieces[:-1]])
    piece = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    # Equal strings have their anchor at the same distance, so only such suffixes are compared.
    distance = (shapes & 127)[piece] - within
    order = np.lexsort((places[piece], docs[piece], distance, anchors[piece]))
    piece, within, distance = piece[order], within[order], distance[order]
    kind = anchors[piece]
    groups = np.cumsum(np.r_[False, (kind[1:] != kind[:-1]) | (distance[1:] != distance[:-1])])
    starts = offsets[piece] + within
    order, same = Suffixes(data, LENGTH).sort(starts, groups)
    first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    doc, place = docs[piece], places[piece] + within
    repeated = np.zeros(len(order), bool)
    # Copies of one row share their place and do not repeat each other.
    repeated[order] = (doc[order] != doc[first]) | (place[order] != place[first])
    is_open = ((kind & 1 == 1) | (kind == cut)) if cut is not None else kind & 1 == 1
    firsts = np.zeros(len(order), bool)
    firsts[order[~same]] = True
    firsts &= is_open
    digests = [xxh3_128_digest(data[s:s + LENGTH]) for s in starts[firsts].tolist()]
    # Repeated strings that follow each other become one run.
    back = np.lexsort((place[repeated], doc[repeated]))
    run_doc, run_place = doc[repeated][back], place[repeated][back]
    head = np.r_[True, (run_doc[1:] != run_doc[:-1]) | (run_place[1:] > run_place[:-1] + 1)][:len(back)]
    heads = np.flatnonzero(head)
    tails = np.r_[heads[1:], len(back)][:len(heads)] - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(np.r_[run_doc[heads], doc[firsts]]), pa.array(np.r_[run_place[heads], place[firsts]]),
         pa.array(np.r_[run_place[tails] - run_place[heads] + 1, np.ones(len(digests), np.int64)].astype(np.int32)),
         pa.array([None] * len(heads) + digests, pa.binary())], names=["doc_id", "place", "strings", "digest"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed before they are shuffled."""
    from zstandard import ZstdCompressor

    compress = ZstdCompressor(level=1).compress
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            data = [compress(text.encode("utf-8")) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("version"), pa.array(data, pa.binary())],
                                             names=["doc_id", "version", "data"])


def _piece_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from zstandard import ZstdDecompressor

    names = ["anchor", "doc_id", "place", "shape"]
    expand = ZstdDecompressor().decompress
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            columns, found = {name: [] for name in names}, []
            for row in batch.slice(at, 256).to_pylist():
                data = expand(row["data"])
                for piece in row["pieces"]:
                    start = piece["place"] & POSITION
                    found.append(data[start:start + (piece["shape"] >> 7) + LENGTH - 1])
                    for name in names:
                        columns[name].append(row[name] if name == "doc_id" else piece[name])
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[name], pa.int32() if name == "shape" else pa.int64()) for name in names] + [pa.array(found, pa.binary())],
                names=names + ["text"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from zstandard import ZstdDecompressor

    expand = ZstdDecompressor().decompress
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            sizes, removed, kept = [], [], []
            for packed, runs in zip(part.column("data").to_pylist(), part.column("runs").to_pylist()):
                data, merged, parts, last = expand(packed), [], [], 0
                for start, end in sorted((r["place"] & POSITION, (r["place"] & POSITION) + r["strings"] + LENGTH - 1) for r in runs or ()):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], end)
                    else:
                        merged.append({"start": start, "end": end})
                for span in merged:
                    parts.append(data[last:span["start"]])
                    last = span["end"]
                sizes.append(len(data))
                removed.append(merged)
                kept.append(b"".join(parts) + data[last:])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, spans), pa.array(kept, pa.binary())],
                                             names=["doc_id", "n_bytes", "removed", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the passages that occur earlier: doc_id, n_bytes, removed (spans of bytes,
    end exclusive) and kept (the other bytes, joined).

    A byte of the UTF-8 text goes if it lies in a string of LENGTH bytes that also starts earlier, in a
    document with a smaller id or further to the front of the same one. The given texts count, not what is
    left of them, so the first occurrence stays whole. Spans can cut a character in two.

    A null text is empty, and texts under LENGTH bytes stay as they are. A null id counts as the least. Ids
    should be unique: equal rows get equal results and do not repeat each other, and different texts of
    one id are told apart by 15 bits of a hash. No documents give no rows.
    """
    none = F.lit(-1 << 63)
    docs = texts(docs, id_col, text_col).select(F.coalesce("doc_id", none).alias("doc_id"), "text",
                                                F.shiftrightunsigned(F.xxhash64("text"), 49).cast("long").alias("version"))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_STEP)) == 0).mapInArrow(lambda b: _pieces(b, np.zeros(0, np.uint64)), PIECES_SCHEMA)
    shares = keep(sample.groupBy("anchor").agg(F.count("digest").alias("pieces")), "anchor-sample")
    total = shares.agg(F.sum("pieces")).first()[0] or 0
    # At most 1 / HOT_SHARE anchors.
    hot = np.array([r.anchor for r in shares.where(F.col("pieces") > max(10, total * HOT_SHARE)).select("anchor").collect()], np.int64).view(np.uint64)
    pieces = docs.mapInArrow(lambda batches: _pieces(batches, hot), PIECES_SCHEMA)

    group = Window.partitionBy("anchor")
    occurrence = F.rank().over(Window.partitionBy("anchor", "digest").orderBy("doc_id", "place"))
    alike = F.col("least") == F.col("most")
    split = F.col("anchor").bitwiseAND(1) == 1
    found = (pieces.withColumns({"occurrence": occurrence, "least": F.min("digest").over(group), "most": F.max("digest").over(group)})
             .withColumn("repeated", F.col("digest").isNull() | (F.col("occurrence") > 1)).where(F.col("repeated") | split | ~alike)
             .select("doc_id", "place", "shape", F.when(~F.col("repeated"), F.col("anchor")).alias("anchor")))
    found = keep(found, "repeated-pieces")

    version = F.shiftright("place", VERSION_BITS).alias("version")
    packed = docs.mapInArrow(_packed, "doc_id long, version long, data binary")
    unclear = (found.where("anchor IS NOT NULL").groupBy("doc_id", version)
               .agg(F.collect_set(F.struct("anchor", "place", "shape")).alias("pieces")))
    shared = packed.join(unclear, ["doc_id", "version"]).mapInArrow(_piece_texts, "anchor long, doc_id long, place long, shape int, text binary")
    runs = keep(shared.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_blocks, RUNS_SCHEMA), "repeated-strings")
    # One row per block that has the string.
    again = F.rank().over(Window.partitionBy("digest").orderBy("doc_id", "place"))
    later = runs.where("digest IS NOT NULL").withColumn("again", again).where("again > 1")
    all_runs = (found.where("anchor IS NULL").select("doc_id", "place", F.shiftright("shape", 7).alias("strings"))
                .union(runs.where("digest IS NULL").select("doc_id", "place", "strings")).union(later.select("doc_id", "place", "strings"))
                .groupBy("doc_id", version).agg(F.collect_list(F.struct("place", "strings")).alias("runs")))
    result = packed.join(all_runs, ["doc_id", "version"], "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    return result.withColumn("doc_id", F.nullif(F.col("doc_id"), none))
