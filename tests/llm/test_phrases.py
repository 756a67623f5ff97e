import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import phrases
from tidemark.llm.phrases import collocations


def by_hand(docs, at_least, best):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        scored = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            inside = any(100 * b >= 80 * a for q, b in candidates.items() if len(q) > len(p)
                         and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)))
            if not inside:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, i, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["the", "The", "of", "Élan", "in", "new", "york", "(city)", "a", "by"]
    made = [(" ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(rng.randrange(60))),
             rng.choice(["en", "fr", None])) for _ in range(300)]
    return made + [("a passage found in many places", "en")] * 70 + [(None, "en"), ("", None), ("Und so weiter", "und"), ("x" * 100_000, "fr")]


@pytest.mark.parametrize("group_suffixes", [4_000_000, 2000, 40])
def test_phrases_match_plain_counting(spark, texts, group_suffixes):
    docs = spark.createDataFrame([(*t, "x", 1) for t in texts], "text string, lang string, word string, n int").repartition(3)
    found = collocations(docs, at_least=5, best=40, group_suffixes=group_suffixes).collect()
    assert sorted(tuple(r) for r in found) == by_hand(texts, 5, 40)


def test_rare_prefixes_are_not_counted_one_by_one(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(phrases, "written", lambda rows, purpose: kept.setdefault(purpose, rows.cache()))
    docs = spark.createDataFrame([("en", f"the w{i} , the end") for i in range(3000)], "lang string, text string")
    found, _ = phrases.phrase_counts(docs, 30, group_suffixes=4000)
    assert sorted((len(r.words), r.n) for r in found.collect()) == [(1, 3000), (1, 6000), (2, 3000)]
    assert 1 <= kept["phrase-prefixes"].count() < 300


def test_a_full_group_takes_little_memory():
    suffixes = np.random.default_rng(1).integers(1, 50, (phrases.LONGEST, phrases.GROUP_SUFFIXES)).astype(np.uint64)
    group = pa.table({"suffixes": pa.array([suffixes.tobytes()], pa.binary()),
                      "counts": pa.array([np.ones(suffixes.shape[1], "<u4").tobytes()], pa.binary())})
    tracemalloc.start()
    found = phrases._group_nodes(1, "en", group, 30)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows >= 49 * 49 and peak < 200e6


def test_no_documents_no_phrases(spark, no_docs):
    assert collocations(no_docs, language="source").count() == 0
