"""Near duplicates, fingerprints and nearest neighbours against brute force over all pairs."""

import hashlib
import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starforge.llm import fingerprints, nearest, simhash


def simhash_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(values, max_bits=3):
    """For (id, value) pairs the least id of each one's component, over all pairs."""
    parent = list(range(len(values)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i][1] ^ values[j][1]).bit_count() <= max_bits:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    least = {}
    for i, (doc, _) in enumerate(values):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return [least[root(i)] for i in range(len(values))]


def test_groups_match_brute_force(spark):
    random.seed(5)
    words = [f"w{i}" for i in range(60)]
    texts = [None, "", " \n", "One", "one two"]
    for _ in range(30):
        text = random.choices(words, k=random.randint(5, 400))
        for _ in range(random.randint(1, 5)):
            texts.append(" ".join(text))
            text = text + [random.choice(words)]
    rows = [(1000 - i, t) for i, t in enumerate(texts)] + [(1000, None), (500, "ONE")]
    found = simhash.groups(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS component")).collect()
    values = [(doc, simhash_of(text)) for doc, text in rows]
    expected = {(doc, f"{value:016x}", least) for (doc, value), least in zip(values, least_reachable(values))}
    assert {tuple(r)[:3] for r in found} == expected and len(found) == len(rows)
    assert simhash.groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_large_groups_are_compared_in_parts(spark):
    rng = np.random.default_rng(1)
    base = int(rng.integers(0, 2 ** 62))
    values = sorted({base ^ sum(1 << int(b) for b in set(rng.integers(0, 12, 4))) for _ in range(300)} | {int(x) for x in rng.integers(0, 2 ** 62, 100)})
    links = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), block=32)
    from starforge.llm.components import components

    known = {r.id: r.component for r in components(links).collect()}
    expected = least_reachable([(v, v) for v in values])
    assert [known.get(v, v) for v in values] == expected


def test_fingerprints_follow_edits():
    text = "first paragraph of the text\nsecond one, longer than that\n\nlast"
    known = fingerprints.fingerprint(text)
    assert (fingerprints.fingerprint("\n".join(reversed(text.split("\n")))) == known).all()
    for cut in range(len(text) + 1):
        new_text, new = fingerprints.edited(known, text, cut, "é new\nend")
        assert (new == fingerprints.fingerprint(new_text)).all()
        assert (new != known).any()


def test_short_lines_count_for_likeness():
    random.seed(8)
    words = ["".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=random.randint(1, 15))) for _ in range(400)]
    text, other = "\n".join(words[:200]), "\n".join(words[200:])
    known = fingerprints.fingerprint(text)
    new_text, new = fingerprints.edited(known, text, len(text) * 3 // 4, other[:len(text) // 4])
    assert (new == fingerprints.fingerprint(new_text)).all()
    assert 0.55 < fingerprints.likeness(known, new) < 0.95
    assert fingerprints.likeness(known, fingerprints.fingerprint(other)) < 0.35
    assert fingerprints.likeness(fingerprints.fingerprint("a\nb\nc\nd"), fingerprints.fingerprint("d\nb\na\nx")) > 0.4


def test_edits_are_compared_in_order(spark):
    random.seed(6)
    texts = ["".join(random.choices("abcdefgh \n", k=random.choice([0, 3, 50, 900]))) for _ in range(80)] + ["é" * 5000]
    rows = [(i * 3 - 40, t) for i, t in enumerate(texts)]
    shuffled = random.sample(rows, len(rows))
    for parts in (1, 7):
        docs = spark.createDataFrame(shuffled, "doc_id long, text string").selectExpr("*", "1 AS part")
        found = {r.doc_id: r for r in fingerprints.compare_edits(docs, parts=parts).collect()}
        assert len(found) == len(rows)
        for i, (doc, text) in enumerate(rows):
            following, n = texts[(i + 1) % len(rows)], len(text)
            edited = text[:n - n // 4] + following[:n // 4]
            r = found[doc]
            assert r.n_chars == n and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert r.fingerprint == fingerprints.written(fingerprints.fingerprint(text))
            assert r.edited_fingerprint == fingerprints.written(fingerprints.fingerprint(edited))
            assert 0 <= r.near_next <= 1 and (r.near_next == 1) == (r.fingerprint == found[rows[(i + 1) % len(rows)][0]].fingerprint)


def test_repeated_and_null_ids_are_all_compared(spark):
    rows = [(5, f"text {i}") for i in range(200)] + [(None, "x"), (None, None), (1, "a"), (9, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert fingerprints.compare_edits(docs, parts=8).count() == len(rows)
    one = fingerprints.compare_edits(docs.where("doc_id = 9")).collect()
    assert [(r.doc_id, r.near_next) for r in one] == [(9, 1.0)]
    assert fingerprints.compare_edits(docs.limit(0)).count() == 0


def exact(vectors, queries, k):
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids], float)
    out = {}
    for q in queries:
        score = (x * np.array(vectors[q], float)).sum(1)
        out[q] = [(int(ids[i]), float(score[i])) for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
    return out


def test_neighbours_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=6).round(1).tolist() for i in range(300)}
    vectors |= {i: [1.0, 2.0, 0.0, 0.0, 0.0, 0.0] for i in range(300, 400)}  # equal vectors
    odd = [(900, None), (901, [0.0] * 6), (902, [None] + [1.0] * 5), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").selectExpr("*", "1 AS list", "2 AS score")
    found = {}
    for r in nearest.search(df, df.where("vec_id % 20 = 0 OR vec_id > 899"), 20, probed_share=1.0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    expected = exact(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert found.keys() == expected.keys()
    hits = sum(len({v for v, _ in found[q]} & {v for v, _ in expected[q]}) for q in found)
    assert hits >= 0.97 * sum(map(len, expected.values()))
    assert [v for v, _ in found[320]] == [v for v, _ in expected[320]]
    few = nearest.search(df.where("vec_id < 5"), df.where("vec_id = 0"), 20).collect()
    assert [r.vec_id for r in few] == [v for v, _ in exact({i: vectors[i] for i in range(5)}, [0], 20)[0]]
    assert nearest.search(df.limit(0), df).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01", "sf0.1"])
def test_recall_on_stored_vectors(spark, data_dir, folder):
    df = spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet")
    vectors = {r.vec_id: r.embedding for r in nearest.usable(df, "vec_id", "embedding").withColumnRenamed("vector", "embedding").collect()}
    found = {}
    for r in nearest.search(df, df.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    expected = exact(vectors, found, 20)
    assert np.mean([len(found[q] & {v for v, _ in expected[q]}) / len(expected[q]) for q in found]) >= 0.9
