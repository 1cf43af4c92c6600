"""Byte-pair encoding and packing against the public tokenizer libraries."""

import base64
import os
import random
import zlib

import numpy as np
import pytest

from starforge.llm import byte_pairs, packing
from starforge.llm.queries import tokenizer_file

RANKS, TOKENIZER = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("byte_bpe_50k.json")
TEXTS = [None, "", " ", "a  b   c \n\n d", "the the the", "Größe 12345!!", " x   y", "日本 text", "z" * 3000, "word " * 5000, "<|endoftext|>"]


@pytest.fixture(scope="module")
def reference():
    import tiktoken

    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(RANKS), special_tokens={})


@pytest.fixture(scope="module")
def pairs():
    return byte_pairs.BytePairs(byte_pairs.read_ranks(RANKS))


def test_encodings_agree(reference, pairs):
    words = packing.WordTokenizer(TOKENIZER)
    random.seed(2)
    made_up = ["".join(random.choices("aaabtheréñ \n 1'sre.,!*#日本 \t", k=random.randint(0, 30))) for _ in range(3000)]
    for text in [t or "" for t in TEXTS] + made_up:
        ids = reference.encode_ordinary(text)
        assert pairs.encode(text) == ids, text
        assert np.frombuffer(words.encode(text), "<u4").tolist() == ids, text
        assert pairs.decode(ids) == text.encode()


def test_appending_and_editing_keep_the_encoding_exact(pairs):
    random.seed(3)
    for _ in range(300):
        piece = "".join(random.choices("aaathingretion", k=random.randint(0, 300))).encode()
        last = pairs.extend(piece, [])
        assert pairs.extend(piece + b"ing", list(last)) == pairs.extend(piece + b"ing", [])
        start = random.randint(0, len(piece))
        end = random.randint(start, min(len(piece), start + 4))
        edited, after = pairs.edit(piece, last, start, end, random.choice([b"", b"x", b"ing"]))
        assert after == pairs.extend(edited, [])


def test_round_trip_rows(spark, reference):
    import hashlib

    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(4, TEXTS[4])], "doc_id long, text string").selectExpr("*", "1 AS n_tokens")
    rows = byte_pairs.round_trip(docs, RANKS).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        ids = reference.encode_ordinary(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    encoded = {r.doc_id: r.ids for r in byte_pairs.encode(docs, RANKS).collect()}
    assert encoded[4] == reference.encode_ordinary(TEXTS[4]) and encoded[0] == []


def test_packing_covers_every_token_once(spark, reference):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(4, TEXTS[4])], "doc_id long, text string").selectExpr("*", "1 AS start").repartition(3)
    made = packing.pack(docs, TOKENIZER, length=64)
    pieces = made.collect()
    by_sequence, by_doc = {}, {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
        by_doc.setdefault(p.doc_id, []).append(p)
        ids = np.frombuffer(p.ids, "<u4").tolist()
        whole = reference.encode_ordinary(TEXTS[p.doc_id] or "") + [packing.END_TOKEN]
        assert ids == whole[p.start:p.start + p.length] and p.doc_tokens == len(whole)
        assert p.ids_crc32 == zlib.crc32(p.ids)
    for doc, parts in by_doc.items():
        assert sum(p.length for p in parts) == parts[0].doc_tokens * (2 if doc == 4 else 1)
    ends = []
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        ends.append(at)
    assert sorted(by_sequence) == list(range(len(by_sequence))) and sorted(ends)[1:] == [64] * (len(ends) - 1)
    whole = packing.sequences(made).collect()
    assert sum(len(r.ids) for r in whole) == 4 * sum(p.length for p in pieces)
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0


def test_rank_file_is_read():
    with open(RANKS, "rb") as lines:
        token, rank = next(lines).split()
    assert byte_pairs.read_ranks(RANKS)[base64.b64decode(token)] == int(rank) and os.path.exists(TOKENIZER)
