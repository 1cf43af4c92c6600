"""Byte-pair encoding of whole texts by dynamic programming over prefixes, and decoding.

Of the tokens that can end a given byte prefix exactly one belongs to the prefix's encoding. It is
stored for every prefix. The encoding of a longer prefix is that of a shorter one plus one token, if
the merges would leave the boundary between the last two tokens alone, which their own merge
histories tell. So appending bytes never changes what is stored, and after an edit only the prefixes
near it are worked out again.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.packing import SPACE_RUN, words_of
from starforge.llm.storage import texts

# How texts are cut before merging, as published with this kind of vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words whose tokens each Python worker remembers.
REMEMBERED_WORDS = 1 << 19
REMEMBERED_PAIRS = 1 << 18
ENCODED_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_ranks(path: str) -> dict[bytes, int]:
    """A ``.tiktoken`` file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """A vocabulary of merge ranks; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.halves = cache(self._halves)
        self.stay_apart = lru_cache(REMEMBERED_PAIRS)(self._stay_apart)
        self.word_ids = lru_cache(REMEMBERED_WORDS)(self._word_ids)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        parts = [bytes([b]) for b in self.tokens[token]]
        if len(parts) == 1:
            return None
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, len(self.ranks) + 256), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the encoding of the two tokens' bytes is these two tokens.

        Both merge histories are undone from the last merge back. The tokens stay apart unless, at
        some moment, the two that face each other across the boundary would have been merged first.
        """
        left_until = right_until = len(self.ranks) + 256
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < left_until and joined <= right_until:
                return False
            left_halves, right_halves = self.halves(left), self.halves(right)
            if left_halves is None and right_halves is None:
                return True
            if right_halves is None or left_halves is not None and left > right:
                left_until, left = left, left_halves[1]
            else:
                right_until, right = right, right_halves[0]

    def extend(self, piece: bytes, last: list[int], upto: int | None = None) -> list[int]:
        """Appends the last token of each further prefix of ``piece`` to ``last`` (that of the n-th prefix at n - 1)."""
        rank_of, longest, stay_apart = self.ranks.get, self.longest, self.stay_apart
        for end in range(len(last) + 1, (len(piece) if upto is None else upto) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = rank_of(piece[start:end])
                if token is not None and (not start or stay_apart(last[start - 1], token)):
                    last.append(token)
                    break
        return last

    def ids_of(self, last: list[int]) -> list[int]:
        """The whole encoding, read from the end by the stored last tokens."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def edit(self, piece: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """``piece`` with the bytes from start to end replaced, and its prefixes' last tokens.

        Prefixes before the edit keep theirs. Behind it, as soon as as many in a row as the longest
        token has bytes are what they were, so are all that follow.
        """
        edited, shift = piece[:start] + new + piece[end:], len(new) - (end - start)
        found, same = last[:start], 0
        while len(found) < len(edited) and same < self.longest:
            self.extend(edited, found, len(found) + 1)
            before = len(found) - shift
            same = same + 1 if before > end and last[before - 1] == found[-1] else 0
        return edited, found + last[len(found) - shift:] if len(found) < len(edited) else found

    def _word_ids(self, word: str) -> tuple[int, ...]:
        return tuple(i for piece in self.split(word) for i in self.ids_of(self.extend(piece.encode("utf-8"), [])))

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, each match of the split pattern encoded separately."""
        if SPACE_RUN.search(text):
            return [i for piece in self.split(text) for i in self.word_ids(piece)]
        return list(chain.from_iterable(map(self.word_ids, words_of(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@cache
def byte_pairs(ranks_file: str) -> BytePairs:
    """One per Python worker, so that the words it remembers serve all its tasks."""
    return BytePairs(read_ranks(ranks_file))


def _digests(ranks_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(ranks_file)
        written = {i: str(i) for i in pairs.tokens}
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column("text"):
                ids = pairs.encode(text.as_py())
                counts.append(len(ids))
                encoded.append(hashlib.sha256(" ".join(map(written.__getitem__, ids)).encode("ascii")).hexdigest())
                decoded.append(hashlib.sha256(pairs.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                                              pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def _token_ids(ranks_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [pairs.encode(text) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])
    return run


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids array<int>): each whole text's token ids. A null or empty text has none."""
    return texts(docs, id_col, text_col).mapInArrow(_token_ids(ranks_file), "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every whole text, decodes the ids again and returns digests of both.

    doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one space) and decoded_sha256 (of the
    decoded bytes, so equal to the text's own). A null text counts as empty; repeated rows stay.
    """
    return texts(docs, id_col, text_col).mapInArrow(_digests(ranks_file), ENCODED_SCHEMA)
