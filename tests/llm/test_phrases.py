"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter, defaultdict

from starforge.llm import phrases


def plain_collocations(rows, support, top, max_words=5):
    """All phrases of all texts counted one by one."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        absorbed = {q[i:j] for q, a in candidates.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                    if j - i < len(q) and f[q[i:j]] <= a}
        scored = []
        for p, a in candidates.items():
            if p not in absorbed:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return found


def sample_rows():
    random.seed(3)
    words = ["the", "The", "of", "und", "é", "É", "x\x1cy", "new", "york", "city"] + [f"w{i}" for i in range(30)]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(None, "en"), ("", None), (" \t ", "en"), ("...", "de"), ("a a a a a a a a", None)]
    for i in range(300):
        text = random.choices(words, weights, k=random.randint(1, 120))
        at = random.randrange(len(text))
        text[at:at] = random.choice([[], ["in", "new", "york", "city"], ["once", "upon", "a", "time"]])
        rows.append((random.choice([" ", "  ", "\t"]).join(text).replace("und ", "und" + random.choice([". ", "\r\n", ",", " "])),
                     random.choice(["en", "en", "en", "de", None])))
    return rows + rows[-20:]


def test_collocations_match_plain_counting(spark):
    rows = sample_rows()
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS phrase", "'x' AS f").repartition(7)
    for support, top, shards in ((8, 1000, 3), (20, 5, 16)):
        found = [tuple(r) for r in phrases.collocations(docs, support, top=top, shards=shards).collect()]
        expected = plain_collocations(rows, support, top)
        assert set(found) == expected and len(found) == len(expected) > 10


def test_long_texts_are_cut_where_phrases_end(monkeypatch):
    monkeypatch.setattr(phrases, "SEGMENT_BYTES", 12)
    text = "Aa bb. cc dd ee ff gg hh ii\nj, k l m n o p"
    parts = list(phrases.words_of(text))
    assert len(parts) > 2 and all(part[-1] == b"." for part in parts[:-1])
    assert sum(parts, []) == b"aa bb . cc dd ee ff gg hh ii . j . k l m n o p".split()


def test_no_documents_have_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
