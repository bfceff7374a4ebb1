"""Mixing of sources against a plain version of the water-filling, on small made-up rows."""

import collections
import random
from fractions import Fraction

import pytest

from tabprep.llm.mixing import mix_sources, repeat_texts, weights_in_order


def plain_targets(sizes, weights, epochs, total):
    """Share the total by weight, clamp, and share the excess again until nothing is above."""
    targets, open_, left = {}, {s for s in sizes if weights[s] > 0}, Fraction(total)
    while open_:
        each = left / sum(weights[s] for s in open_)
        above = {s for s in open_ if each * weights[s] >= epochs * sizes[s]}
        for s in above or open_:
            targets[s] = Fraction(epochs * sizes[s]) if above else each * weights[s]
        if not above:
            break
        left -= sum(targets[s] for s in above)
        open_ -= above
    return targets


def made_up_docs():
    rng = random.Random(3)
    names = ["big"] * 300 + ["b"] * 3 + ["é", "z", None] * 20 + ["tiny", "none"]
    docs = [(k, s, 0 if s == "none" else rng.choice([1, 7, 60, 900]), "x") for k, s in enumerate(names)]
    return docs + [(None, "b", None, "x"), (5, "big", 40, "x"), (5, "big", 40, "x")]


SCHEMA = "doc_id long, source string, size long, target string"  # the last one is replaced


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), SCHEMA)


@pytest.mark.parametrize("total", [None, 500, 10**7])
def test_sources_reach_their_targets(docs, total):
    sizes = collections.Counter()
    for _, source, size, _ in made_up_docs():
        sizes[source] += size or 0
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    expected = plain_targets(sizes, weights, 3, sum(sizes.values()) if total is None else total)
    rows = mix_sources(docs, weights_in_order(docs, "source", (5, 2, 1)), total=total).collect()
    assert len(rows) == len(made_up_docs())
    taken = collections.Counter()
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(float(expected[r.source]))
        assert 0 <= r.taken <= 3 * (r["size"] or 0)
        taken[r.source] += r.taken
    for source in sizes:  # copies at the cut share it evenly, which may leave a word over
        assert abs(taken[source] - expected[source]) <= 2


def test_reruns_agree_on_any_partitioning(docs):
    weights = weights_in_order(docs, "source", (3, 1))
    pick = lambda df, seed: sorted((tuple(r) for r in mix_sources(df, weights, seed=seed).collect()), key=str)
    assert pick(docs, 1) == pick(docs.repartition(7), 1) != pick(docs, 2)


def test_unlisted_sources_and_empty_tables(spark, docs):
    weights = spark.createDataFrame([("b", 1.0), ("tiny", None)], "source string, weight double")
    assert {r.source for r in mix_sources(docs, weights).where("taken > 0").collect()} == {"b"}
    assert mix_sources(docs.limit(0), weights).count() == 0


def test_texts_are_repeated(spark):
    mixed = spark.createDataFrame([("a  b c", 3, 8), ("d", 1, 0), ("", 0, 0), (None, 0, 0), ("e f", 2, 2)], "text string, size long, taken long")
    assert sorted(r.text for r in repeat_texts(mixed).collect()) == ["a  b c", "a  b c", "a b", "e f"]
