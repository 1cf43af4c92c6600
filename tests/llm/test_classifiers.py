"""Quality and toxicity: accuracy on held-out documents, and odd input."""

import numpy as np
from pyspark.sql import functions as F

from starforge.llm import quality, queries, toxicity


def test_quality_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(queries.held_out(F.col("doc_id")))
    rows = queries.document_quality(spark, folder).join(labels, "doc_id").select("keep", "quality").collect()
    assert np.mean([r.keep for r in rows if r.quality == 1]) > 0.97
    assert np.mean([r.keep for r in rows if r.quality == 0]) < 0.1


def test_all_unlabelled_documents_teach_quality(spark):
    # Made-up documents: good ones of words, bad ones of signs. One source occurs only among 400 unlabelled
    # documents that come last in the order of their hashed ids.
    random = np.random.default_rng(1)
    ids = [r.id for r in spark.range(4000).orderBy(F.xxhash64("id")).collect()]
    rows = []
    for place, doc in enumerate(ids):
        chars = list("abcdefgh   ") if doc % 2 else list("#%*|<>09   ")
        rows.append((doc, "".join(random.choice(chars, 200)), "en", "late" if place >= 3600 else f"s{doc % 2}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(doc, doc % 2) for doc in ids[:300]], "doc_id long, quality int")
    slot = int(np.flatnonzero(quality.metadata_features("en", "late", 0, 0)[quality.NAME_SLOTS:])[0]) + quality.NAME_SLOTS
    model = quality.fit(docs, labels)
    assert model.metadata[slot] != 0
    assert all(r.keep == r.doc_id % 2 for r in quality.score(docs, model).collect())


def test_toxicity_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    assert np.mean([r.predicted for r in rows if r.toxic == 1]) > 0.7
    assert np.mean([r.predicted for r in rows if r.toxic == 0]) < 0.02


def test_gapped_insults_are_tolerated():
    # Made-up sentences; every other one holds one mild insult, in a few spellings.
    random = np.random.default_rng(0)
    syllables = ["ta", "ri", "mon", "sel", "ver", "do", "lin", "gar", "pe", "stu"]
    words = ["".join(random.choice(syllables, random.integers(1, 4))) for _ in range(300)]
    insults = ("blockhead", "blockheads", "blokhead", "block-heead")
    texts = [" ".join([*random.choice(words, 20), *([insults[i // 2 % 4]] if i % 2 else [])]) for i in range(600)]
    scorer = toxicity.Scorer(toxicity.train(texts, np.arange(600) % 2))
    for text in ("what a blockhead", "what a b-l-o-c-k-h-e-a-d", "what a blocxkhead", "what a BLOCK_HEAD"):
        assert scorer.score(text) > 0.7, text
    assert scorer.score(" ".join(words[:20])) < 0.1 and scorer.score("") < 0.1


def test_odd_documents_are_scored(spark):
    rows = [(1, None, None, None), (2, "", "en", ""), (3, "word " * 50_000, "en", "s"), (3, "word", "en", "s"), (None, "a b", "de", "t"), (4, "x" * 100_000, "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 AS score", "2 AS label", "3 AS id")
    few = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (3, None, 1), (3, 1, 0)], "doc_id long, quality int, toxic int")
    for labels in (few, few.limit(0), few.where("doc_id = 1")):
        scored = quality.score(docs, quality.fit(docs, labels)).collect()
        assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
        marked = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
        assert len(marked) == len(rows) and all(0 <= r.score <= 1 for r in marked)
    model = quality.fit(docs.limit(0), few)
    assert quality.score(docs.limit(0), model).count() == 0


def plain_likeness(a: str, b: str) -> float:
    """The kernel of two words by listing every subsequence."""
    from itertools import combinations

    def parts(word):
        sums, marked = {}, f"\x02{word}\x03"
        for places in combinations(range(len(marked)), toxicity.LETTERS):
            spread = places[-1] - places[0] + 1
            if spread <= toxicity.SPAN:
                key = "".join(marked[i] for i in places)
                sums[key] = sums.get(key, 0) + toxicity.GAP_DISCOUNT ** (spread - toxicity.LETTERS)
        length = sum(v * v for v in sums.values()) ** 0.5
        return {k: v / length for k, v in sums.items()}

    x, y = parts(a), parts(b)
    return sum(v * y.get(k, 0) for k, v in x.items())


def test_kernel_matches_listed_subsequences():
    marks, words = ["idiot", "aaaaaaaa", "moron"], ["idiot", "idixot", "aaaa", "idiots", "other", "mor.on"]
    own, values = toxicity.Landmarks(marks).values(words)
    found = dict(zip(own.tolist(), values.tolist()))
    for i, word in enumerate(words):
        for j, mark in enumerate(marks):
            like = plain_likeness(word.replace(".", ""), mark)
            expected = like ** toxicity.POWER if like >= toxicity.LEAST_LIKENESS else 0
            assert abs(found.get(i, [0, 0, 0])[j] - expected) < 1e-6, (word, mark)


def test_letters_apart_are_one_word():
    assert toxicity.words_of("You I D I O T now, a b c") == ["you", "idiot", "now,", "a", "b", "c"]
