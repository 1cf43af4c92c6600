"""Packing of tokenized documents into fixed-length training sequences, by concatenating and cutting.

Every document's tokens, with an end token behind them, are laid end to end and cut into windows of
equal length. A document's place in that stream is the sum of all tokens before it, found in two
passes: each partition adds up its own documents while it tokenizes them, and the partitions'
totals, one number each, give every partition its start. Nothing is shuffled, and only the last
sequence can be short.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.storage import keep, texts

SEQUENCE_LENGTH = 1024
END_TOKEN = 0
# Text tokenized at once, and the most memory for remembered words in each Python worker.
CHUNK_BYTES = 4_000_000
REMEMBERED_BYTES = 120_000_000
# Cuts a text before each space or line break, and where a word ends in a comma or full stop. The split
# pattern of a byte-level vocabulary cuts there too, unless three white-space characters meet.
words_of = re.compile(r"\n| ?[^\W\d_]++(?=[.,])| ?[^ \n]+| ").findall
SPACE_RUN = re.compile(r"\s\s(?:\s|\Z)")
# 1 for ASCII letters, 2 for digits, 3 for other signs, 0 for white space and all else.
KINDS = np.array([chr(i).isascii() and (1 if chr(i).isalpha() else 2 if chr(i).isdigit() else 3 if 32 < i < 127 else 0) for i in range(256)], np.uint8)
TOKENS_SCHEMA = "partition int, start long, doc_id long, doc_tokens long, ids binary"


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, from a byte-level BPE ``tokenizers`` file.

    Tokens never reach over a word's end, so only the distinct words of many texts are tokenized, each with
    the space before it, and their ids are put in place by array operations. Words are remembered in two
    generations: when the newer one is full, the older one goes, with the words not seen since. Texts
    with longer runs of white space are tokenized in one piece.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.newer: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.held = 0

    def _encode(self, parts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        ids = list(map(self.newer.get, words))
        missing = [i for i, found in enumerate(ids) if found is None]
        for i in missing:
            ids[i] = self.older.get(words[i])
        new = [i for i in missing if ids[i] is None]
        for i, found in zip(new, self._encode([words[i].decode("utf-8") for i in new])):
            ids[i] = found
        for i in missing:
            self.newer[words[i]] = ids[i]
            self.held += len(words[i]) + len(ids[i]) + 130
        if self.held > REMEMBERED_BYTES // 2:
            self.newer, self.older, self.held = {}, self.newer, 0
        return ids

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        parts = [b"" if SPACE_RUN.search(text) else text.encode("utf-8") for text in texts]
        ends = np.cumsum([len(part) for part in parts])
        joined = b"".join(parts)
        data = np.frombuffer(joined, np.uint8)
        # A word starts at a space or line break, behind a line break, and where letters, digits and signs
        # meet, but not behind an apostrophe, which can belong to the letters.
        kinds = KINDS[data]
        starts = (data == 32) | (data == 10)
        starts[1:] |= (data[:-1] == 10) | (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0) & (data[:-1] != 39)
        starts[np.r_[0, ends[:-1]][ends > np.r_[0, ends[:-1]]]] = True
        starts = np.flatnonzero(starts).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(np.append(starts, np.int32(len(data)))), pa.py_buffer(joined)])
        distinct = words.dictionary_encode()
        ids = pa.array(self._word_ids(distinct.dictionary.to_pylist()), pa.binary()).take(distinct.indices)
        if not len(ids):
            return self._encode(texts)
        _, offsets, found = ids.buffers()
        bounds = np.frombuffer(offsets, np.int32)[ids.offset:][np.r_[0, np.searchsorted(starts, ends)]].tolist()
        view = memoryview(found) if found else b""
        return [bytes(view[a:b]) if part or not text else self._encode([text])[0]
                for a, b, part, text in zip(bounds, bounds[1:], parts, texts)]

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]


@cache
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """One per Python worker, so that the words it remembers serve all its tasks."""
    return WordTokenizer(tokenizer_file)


def _tokenized(tokenizer_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, partition, start = word_tokenizer(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([END_TOKEN], "<u4").tobytes()
        for batch in batches:
            # Rows that start in the same CHUNK_BYTES of text go together.
            sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)) // CHUNK_BYTES
            cuts = np.r_[0, np.flatnonzero(np.diff(sizes)) + 1, batch.num_rows].tolist()
            for at, until in zip(cuts, cuts[1:]):
                part = batch.slice(at, until - at)
                if not part.num_rows:
                    continue
                ids = [found + end for found in tokenizer.encode_all(part.column("text").to_pylist())]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                starts = start + np.cumsum(counts) - counts
                start += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), partition, np.int32)), pa.array(starts), part.column("doc_id"), pa.array(counts),
                     pa.array(ids, pa.binary())], names=["partition", "start", "doc_id", "doc_tokens", "ids"])
    return run


def pack(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document that lies within one sequence.

    doc_id, start (the document's tokens before the piece), length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), doc_tokens (with the end token), sequence_id, offset (where the
    piece begins in its sequence) and ids (those bytes). A null or empty text is one end token, a
    long text runs over as many sequences as it needs, and repeated rows are packed as often as
    they occur. No documents give no pieces.
    """
    tokens = keep(texts(docs, id_col, text_col).mapInArrow(_tokenized(tokenizer_file), TOKENS_SCHEMA), "tokens")
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the input.
    offsets = (tokens.groupBy("partition").agg(F.sum("doc_tokens").alias("total"))
               .select("partition", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))
    placed = tokens.join(F.broadcast(offsets), "partition").withColumn("at", F.col("base") + F.col("start"))

    def piece(sequence_id):
        begin = F.greatest(sequence_id * length, F.col("at"))
        size = F.least((sequence_id + 1) * length, F.col("at") + F.col("doc_tokens")) - begin
        start = begin - F.col("at")
        ids = F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (size * 4).cast("int"))
        return F.struct(start.alias("start"), size.alias("length"), F.crc32(ids).alias("ids_crc32"), F.col("doc_tokens"),
                        sequence_id.alias("sequence_id"), (begin - sequence_id * length).alias("offset"), ids.alias("ids"))

    sequences = F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("doc_tokens") - 1) / length))
    return (placed.select("doc_id", F.transform(sequences, piece).alias("pieces"))
            .select("doc_id", F.inline("pieces")))


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, length, ids): the packed sequences themselves, from the pieces of ``pack``.

    A sequence has at most as many pieces as tokens, so each group is small.
    """
    return (pieces.groupBy("sequence_id")
            .agg(F.sum("length").alias("length"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", "length",
                    F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids")))
