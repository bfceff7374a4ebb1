"""Alignment of two tokenizers against a plain version, on small made-up texts."""

import collections
import os

import pytest

from tabprep.llm import alignment
from tabprep.llm.alignment import align_tokenizers, link_support
from tabprep.llm.staging import Stages

TEXTS = [
    None, "", " ", "one", "one", "Straße  größer 東京 🙂\n\n", "a ▁ b", "▁", "<|endoftext|> </s> <0x41>", "x" * 300, "tokenization of unbelievable words, 12345.678!",
    "The cat isn't here.\tIt's gone\r\n" * 40, "word " * 20000,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def test_byte_level_tokens_equal_the_library(files):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(files[0])
    library.encode_special_tokens = True
    assert all(len(library.model.tokenize(token)) == 1 for token in library.get_vocab(with_added_tokens=False))  # merging by identifier finds every token
    characters = [chr(c) for c in range(1, 0x3100) if not 0xD800 <= c < 0xE000]
    texts = [*filter(None, TEXTS), "a" + " " * 60_000 + "b", *(f"a{c}b1{c}2 {c}-{c}{c} x" for c in characters)]
    assert alignment.ByteLevelTokens(open(files[0], "rb").read()).encode(texts) == [library.encode(" " + t, add_special_tokens=False).ids for t in texts]


def plain_alignment(text, a, b):
    """Cut both sides wherever a token of each ends at the same byte."""
    side_a = [(i, a.bytes[i]) for i in a.encode([text])[0]]
    side_b = [(i, b.bytes[i]) for i in b.encode([text])[0]]
    source = b" " + text.encode()
    if not text or b"".join(x for _, x in side_a) != source or b"".join(x for _, x in side_b) != source:
        return [], []
    ends = []
    for side in (side_a, side_b):
        at, own = 0, {}
        for i, x in side:
            at += len(x)
            own[at] = i
        ends.append(own)
    common = sorted(set(ends[0]) & set(ends[1]))
    groups = [";".join("|".join(",".join(str(own[e]) for e in sorted(own) if low < e <= high) for own in ends) for low, high in zip([0, *common], common))]
    return groups, [(ends[0][e], ends[1][e], e - 1) for e in common]


def test_alignment_equals_a_plain_version(spark, files):
    a, b = (kind(open(path, "rb").read()) for kind, path in zip((alignment.ByteLevelTokens, alignment.PieceTokens), files))
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(TEXTS)] + [(3, "one", "x", 1)], "doc_id long, text string, groups string, row int")
    expected = {k: plain_alignment(t or "", a, b) for k, t in enumerate(TEXTS)}
    counts = collections.Counter((x, y) for k in [*expected, 3] for x, y, _ in expected[k][1])
    best = {y: max(n for (_, z), n in counts.items() if z == y) for _, y in counts}
    got = link_support(align_tokenizers(docs, *files), Stages(spark, "test-alignment"), slots=4).collect()  # most pairs go through the join
    assert len(got) == len(TEXTS) + 1
    for r in got:
        groups, links = expected[r.doc_id]
        assert r.groups == "".join(groups) and r.text == TEXTS[r.doc_id]
        assert list(zip(r.linked_a, r.linked_b, r.group_ends)) == links
        assert (r.n_best, r.count_sum) == (sum(counts[x, y] == best[y] for x, y, _ in links), sum(counts[x, y] for x, y, _ in links))
    assert [bool(expected[k][1]) for k in (3, 6, 7, 8)] == [True, False, False, True]


def test_tables_without_tokens(spark, files):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    for table, rows in ((docs, 2), (docs.limit(0), 0)):
        found = link_support(align_tokenizers(table, *files), Stages(spark, "test-alignment")).collect()
        assert [(r.n_a, r.n_b, r.groups, r.n_best, r.count_sum) for r in found] == [(0, 0, "", 0, 0)] * rows
