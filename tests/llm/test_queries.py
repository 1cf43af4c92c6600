"""The whole-table queries on stored tables with odd rows, against plain versions of what each returns."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

from starforge.llm import byte_pairs, packing, queries
from test_likeness import exact, least_reachable, simhash_of
from test_phrases import plain_collocations
from test_repeats import plain_spans


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return [(r.doc_id, r.text or "", r.lang) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


@pytest.fixture(scope="module")
def encoding():
    import tiktoken

    ranks = byte_pairs.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def rows_of(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_shards(spark, folder, docs):
    placed = queries.shard_documents(spark, folder).collect()
    assert Counter(r.doc_id for r in placed) == Counter(doc for doc, _, _ in docs)
    assert {r.shard for r in placed} <= set(queries.SHARDS)
    assert max(Counter(r.shard for r in placed).values()) < 5 * len(docs) / len(queries.SHARDS)


def test_near_duplicates(spark, folder, docs):
    values = [(doc, simhash_of(text)) for doc, text, _ in docs]
    expected = Counter((doc, f"{value:016x}", least) for (doc, value), least in zip(values, least_reachable(values)))
    assert rows_of(queries.near_duplicates(spark, folder), "doc_id", "fingerprint", "component_id") == expected


def test_fingerprints(spark, folder, docs):
    rows, by_text, expected = queries.document_fingerprints(spark, folder).collect(), {}, Counter()
    ordered = sorted(docs)
    for at, (doc, text, _) in enumerate(ordered):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + ordered[(at + 1) % len(ordered)][1][:cut]
        expected[doc, len(text), sha256(edited.encode())] += 1
        by_text.setdefault(sha256(text.encode()), set()).add(doc)
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == expected
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert all(len({prints[doc] for doc in same}) == 1 for same in by_text.values())
    assert len(set(prints.values())) == len(by_text)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)


def test_token_round_trip(spark, folder, docs, encoding):
    expected = Counter()
    for doc, text, _ in docs:
        ids = encoding.encode_ordinary(text)
        expected[doc, len(ids), sha256(" ".join(map(str, ids)).encode()), sha256(text.encode())] += 1
    assert rows_of(queries.token_round_trip(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_packed_pieces(spark, folder, docs, encoding):
    ids = {doc: np.array(encoding.encode_ordinary(text) + [packing.END_TOKEN], "<u4") for doc, text, _ in docs}
    covered, sequences = Counter(), {}
    for p in queries.packed_pieces(spark, folder).collect():
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes()) and p.doc_tokens == len(ids[p.doc_id])
        covered[p.doc_id] += p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert covered == Counter({doc: len(tokens) for doc, tokens in ids.items()})
    for spans in sequences.values():
        spans.sort()
        assert [offset for offset, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
    filled = sorted(sum(n for _, n in spans) for spans in sequences.values())
    assert filled[-1] <= 1024 and set(filled[1:]) <= {1024}


def test_nearest_vectors(spark, folder):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
               if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding) and any(r.embedding)}
    found = {}
    for r in queries.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    expected = exact(vectors, [i for i in vectors if i % queries.QUERY_STEP == 0], 20)
    assert found.keys() == expected.keys()
    assert all(abs(score - np.dot(np.array(vectors[q], float), np.array(vectors[v], float))) < 1e-9 for q in found for v, score in found[q])
    assert sum(len(set(dict(found[q])) & set(dict(expected[q]))) for q in found) >= 0.9 * sum(map(len, expected.values()))


def test_unrepeated_documents(spark, folder, docs):
    expected = Counter()
    sizes = {doc: len(text.encode()) for doc, text, _ in docs}
    for doc, kept, spans in plain_spans([(doc, text) for doc, text, _ in docs], 100):
        expected[doc, sizes[doc], sizes[doc] - len(kept), len(spans), sha256(kept)] += 1
    assert rows_of(queries.unrepeated_documents(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_collocations(spark, folder, docs):
    found = rows_of(queries.collocations(spark, folder), "lang", "rank", "phrase", "a", "l", "r", "n", "score")
    assert found == Counter(plain_collocations([(text, lang) for _, text, lang in docs], 100, 2000)) and found


def test_whitened_vectors(spark, folder):
    rows = queries.whitened_vectors(spark, folder).toPandas()
    vectors = [r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
               if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)]
    x = np.floor(np.array(vectors, float) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    values = np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1]
    assert len(rows) == 16 * len(vectors) and set(rows.n) == {len(distinct)} and rows.identity_error.max() < 1e-4
    assert np.allclose(rows.groupby("component").explained.first(), values[:16] / values.sum(), rtol=1e-4)
    assert Counter(rows.deviation) == Counter(np.repeat(((len(distinct) * x - distinct.sum(0)) ** 2).sum(1), 16).tolist())
