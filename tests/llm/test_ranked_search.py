"""Ranked search against a plain version that scores every document, on small made-up texts."""

import collections
import math
import random
import re

import pytest

from tabprep.llm import ranked_search
from tabprep.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, top):
    counts = [(i, collections.Counter(terms_of(t))) for i, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item in {i for i, _ in queries}:
        wanted = {t for i, text in queries if i == item for t in terms_of(text)}
        found = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if c[t])
            if score > 0:
                found.append((-score, i is not None, i))
        out += [(item, k, i, -s) for k, (s, _, i) in enumerate(sorted(found)[:top], 1)]
    return sorted(out, key=str)


def made_up_texts():
    """Skewed words, so that some lists are long; copies, long texts and texts without terms."""
    rng = random.Random(8)
    words = [f"w{k}" for k in range(300)] + ["Straße", "x_y", "don't", "東京", "A1"]
    prose = lambda n: " ".join(words[min(int(rng.paretovariate(0.6)) - 1, len(words) - 1)] for _ in range(n))
    texts = [prose(rng.choice([3, 20, 60])) for _ in range(400)] + [prose(5000), None, "", "-- !", "W7 w7", *["same text w9 w200"] * 70]
    docs = list(enumerate(texts)) + [(3, texts[3]), (None, "w250 w251 same")]
    queries = [(k, prose(12)) for k in range(25)] + [(30, "same text"), (31, None), (32, "unheard"), (33, "w250 W251"), (33, "東京"), (None, "w1 w2 w200")]
    return docs, queries


@pytest.mark.parametrize("one_pass", [True, False])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, one_pass):
    if not one_pass:
        monkeypatch.setattr(ranked_search, "PASS_TERMS", 100)
    docs, queries = made_up_texts()
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    got = rank_documents(frame, spark.createDataFrame(queries, "item_id int, text string"), top=10)
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(docs, queries, 10)


def test_empty_tables(spark):
    none, some = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([], [(1, "a b"), (2, None)]))
    items = some.withColumnRenamed("doc_id", "item_id")
    assert [rank_documents(d, q).count() for d, q in ((none, items), (some, items.limit(0)), (none, items.limit(0)))] == [0, 0, 0]


def test_a_block_gives_all_documents_that_reach_the_bar():
    import numpy as np

    rng = np.random.default_rng(1)
    for _ in range(200):
        rows = 64
        lists = []
        for size in rng.integers(1, rows, 6):
            lists.append((np.sort(rng.choice(rows, size if rng.random() < 0.6 else 2, replace=False)), None))
        lists = [(places, rng.integers(0, 50, len(places))) for places, _ in lists]
        sums = np.zeros(rows, np.int64)
        for places, scores in lists:
            sums[places] += scores
        bar = int(rng.integers(1, 150))
        places, scores = ranked_search.search_block(lists, np.array([s.max() for _, s in lists]), rows, bar)
        assert places.tolist() == np.flatnonzero(sums >= bar).tolist() and scores.tolist() == sums[places].tolist()
