"""Removal of repeated passages, and the suffix sort behind it, against plain text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm import repeats, suffix_sort


@pytest.mark.parametrize("base", [suffix_sort.BASE, 1])
@pytest.mark.parametrize("length", [3, 8, 21])
def test_suffixes_are_sorted_within_groups(base, length):
    """With base 1 a hash ignores the order of bytes, so collisions are many."""
    random.seed(length)
    data = bytes(random.choices(b"ab\x00\xff", [5, 3, 1, 1], k=3000)) + b"ab" * 100
    starts = np.array(random.sample(range(len(data) - length + 1), 2000))
    groups = np.sort(np.array([random.choice([0, 0, 0, 1, 2, 3, i]) for i in range(2000)]))
    order, same = suffix_sort.Suffixes(data, length, base).sort(starts, groups)
    texts = [data[s:s + length] for s in starts]
    expected = sorted(range(2000), key=lambda i: (groups[i], texts[i], i))
    assert order.tolist() == expected
    assert same.tolist() == [i > 0 and groups[expected[i]] == groups[expected[i - 1]] and texts[expected[i]] == texts[expected[i - 1]]
                             for i in range(2000)]


def plain_spans(rows, length):
    """(id, kept, spans) with every string of ``length`` bytes looked up in a set."""
    seen, out = set(), []
    for doc, text in sorted(rows):
        data, removed = text.encode(), bytearray(len(text.encode()) + 1)
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                removed[at:at + length] = b"\x01" * length
            seen.add(data[at:at + length])
        edges = [i for i in range(len(removed)) if removed[i] != (removed[i - 1] if i else 0)]
        kept = bytes(b for b, gone in zip(data, removed) if not gone)
        out.append((doc, kept, list(zip(edges[::2], edges[1::2]))))
    return out


def sample_texts():
    random.seed(11)
    words = ["".join(random.choices("abcdefgé", k=random.randint(1, 9))) for _ in range(300)]

    def text(size):
        return " ".join(random.choices(words, k=size))

    passage, copied = text(40), text(400)
    texts = ["", "a" * 99, "a" * 100, "a" * 101, "x" + "a" * 500 + "y", "ab" * 400, copied, copied, text(3000)]
    for i in range(120):
        near = copied.split(" ")
        near[random.randrange(len(near))] = "changed"
        texts += [text(random.randint(1, 60)) + passage + text(random.randint(1, 60)), " ".join(near) if i % 3 == 0 else text(80)]
    return texts + [texts[8][5000:9000], passage + passage]


@pytest.mark.parametrize("settings", [{}, {"SEGMENT_BYTES": 700, "BLOCK_BYTES": 3000, "HOT_SHARE": 1e-3, "SAMPLE_STEP": 1}])
def test_removed_passages_match_a_plain_search(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(repeats, name, value)
    texts = sample_texts()
    ids = random.sample(range(-50, 5000), len(texts))
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS start", "'x' AS key").repartition(6)
    found = sorted((r.doc_id, bytes(r.kept), [tuple(s) for s in r.removed]) for r in repeats.without_repeats(docs).collect())
    assert found == plain_spans(rows, 100)


def test_repeated_rows_and_nulls(spark):
    long = "one two three four five six seven eight nine ten " * 5
    rows = [(1, long), (1, long), (2, None), (2, long + "end"), (None, "short"), (3, None), (3, "other text with the same id")]
    found = {(r.doc_id, r.n_bytes): bytes(r.kept) for r in repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == 6 and found[None, 5] == b"short" and found[3, 27] == b"other text with the same id"
    assert found[1, 245] == plain_spans([(1, long)], 100)[0][1]
    assert found[2, 248] == plain_spans([(1, long), (2, long + "end")], 100)[1][1]
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_common_phrase_brings_no_passages_together():
    """Only passages that agree on more than the phrase need to be compared."""
    random.seed(3)
    around = ["".join(random.choices("abcdefgh ", k=200)) for _ in range(400)]
    texts = [a + " thank you for your kind order " + b for a, b in zip(around[::2], around[1::2])]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(200)), "version": [0] * 200, "text": texts})
    anchors = [a for b in repeats._pieces(iter([batch]), np.zeros(0, np.uint64)) for a in b.column("anchor").to_pylist()]
    assert len(anchors) > 200 and len(set(anchors)) == len(anchors)
