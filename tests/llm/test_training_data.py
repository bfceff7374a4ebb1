"""Operators for training data against brute-force versions, on small made-up rows with odd cases."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tabprep.llm.decontamination import benchmark_matches, tiles
from tabprep.llm.language_model import score_texts
from tabprep.llm.licenses import find_licenses
from tabprep.llm.near_duplicates import near_duplicate_groups
from tabprep.llm.passages import remove_repeated_passages
from tabprep.llm.pieces import CharacterMap, Encoder, encode_pieces
from tabprep.llm.quality import quality_rules
from tabprep.llm.suffixes import remove_repeated_bytes
from tabprep.llm.url_rules import judge_urls
from tabprep.llm.warc import read_archives, write_archives
from tabprep.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, kept string, bucket int"  # the last two clash with names used inside


def made_up_texts():
    """Invented texts: copies, near copies, shared passages, repeated lines, nulls and empty texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    base, passage = prose(150), prose(70)
    near = [" ".join(w if k != at else "changed" for k, w in enumerate(base.split())) for at in (0, 40, 149)]
    texts = [None, "", " \n\t", "one", "one", "Two Words", base, base, *near, prose(80) + "\n" + passage + "\n" + prose(30), passage + " " + prose(60), "la " * 300, prose(3000) + " " + passage]
    return [(k, t) for k, t in enumerate(texts)] + [(6, base), (None, prose(40)), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in made_up_texts()], SCHEMA)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_repeated_bytes(docs):
    texts = [(i, (t or "").encode()) for i, t in made_up_texts()]
    seen = collections.Counter(b[k : k + 60] for _, b in texts for k in range(len(b) - 59))
    expected = []
    for i, b in texts:
        gone = bytearray(len(b))
        for k in range(len(b) - 59):
            if seen[b[k : k + 60]] > 1:
                gone[k : k + 60] = b"\1" * 60
        expected.append((i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(x for x, y in zip(b, gone) if not y).hex()))
    got = remove_repeated_bytes(docs, length=60).withColumn("kept", F.lower(F.hex("kept")))
    assert rows(got, "doc_id", "n_items", "n_removed", "n_spans", "kept") == sorted(expected, key=str)


def test_repeated_passages(docs):
    seen, expected = {}, []
    order = sorted(((i, re.findall(WORD, t or "")) for i, t in made_up_texts()), key=lambda x: (x[0] is not None, x[0] or 0))
    for i, words in order:
        for k in range(len(words) - 19):
            seen.setdefault(tuple(words[k : k + 20]), (i, k))
    for i, words in order:
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            if seen[tuple(words[k : k + 20])] != (i, k):
                gone[k : k + 20] = [True] * 20
        expected.append((i, len(words), sum(gone), [w for w, g in zip(words, gone) if not g]))
    got = [(r[0], r[1], r[2], re.findall(WORD, r[3].decode())) for r in remove_repeated_passages(docs).select("doc_id", "n_items", "n_removed", "kept").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_near_duplicates(docs):
    sets = {}
    for i, t in made_up_texts():
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.setdefault(i, set()).update(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4)) if words)
    sets.pop(None)
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).where("doc_id IS NOT NULL").collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_null_identifiers_name_no_group_with_others(spark):
    words = [f"w{k}" for k in range(100)]
    near = " ".join([*words[:-1], "other"])
    docs = spark.createDataFrame([(None, " ".join(words)), (5, " ".join(words)), (7, near), (None, "alone here")], "doc_id long, text string")
    assert rows(near_duplicate_groups(docs), "doc_id", "component_id", "kept") == sorted([(None, 5, False), (5, 5, True), (7, 5, False), (None, None, True)], key=str)


def test_near_duplicates_in_crowded_buckets(spark, monkeypatch):
    """Chains of variants, each similar to its neighbours only, and a family just below the limit."""
    from tabprep.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 1)
    rng = random.Random(11)
    texts = []
    for step, length in ((1, 25), (3, 25), (0, 25)):
        words = [f"w{rng.randint(0, 10**6)}" for _ in range(120)]
        for k in range(length):
            if step:
                words = words[step:] + [f"x{rng.randint(0, 10**6)}" for _ in range(step)]
                texts.append(" ".join(words))
            else:  # two own words each: about 0.85 between any two
                own = list(words)
                for at in rng.sample(range(0, 120, 7), 1 + k % 2):
                    own[at] = f"y{k}"
                texts.append(" ".join(own))
    rng.shuffle(texts)
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(root))


def test_sets_are_dealt_into_buckets_once(spark, monkeypatch):
    """A family just below the limit, invented for the test, adds no bucket keys to those of its sets."""
    from tabprep.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 1)
    dealt, deal = [], near_duplicates._keyed
    monkeypatch.setattr(near_duplicates, "_keyed", lambda *a, **k: dealt.append(deal(*a, **k)) or dealt[-1])
    texts = [" ".join(f"y{k}" if at in (20, 50, 80) else f"w{at}" for at in range(120)) for k in range(12)]
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == {k: k for k in range(12)}
    assert sum(keys.count() for keys in dealt) == 12 * 66


def test_quality_counts_and_verdicts(spark, docs):
    expected = []
    for i, t in made_up_texts():
        t = t or ""
        words, where = re.findall(WORD, t), collections.defaultdict(list)
        for k in range(len(words) - 2):
            where[tuple(words[k : k + 3])].append(k)
        covered = {p + d for v in where.values() if len(v) > 1 for p in v for d in range(3)}
        lines = [x for x in t.split("\n") if re.search(WORD, x)]
        expected.append((i, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered), len(words) < 50 or 2 * len(covered) > len(words)))
    assert rows(quality_rules(docs), "doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed") == sorted(expected, key=str)
    good = "\n".join(" ".join(f"word{k * n}" for n in range(1, 9)) + "." for k in range(11, 31))
    menu = "\n".join(f"Home{k} | News{k} | Sport{k} | Shop{k} | Help{k}" for k in range(14))
    judged = quality_rules(spark.createDataFrame([(1, good), (2, menu)], "doc_id long, text string"))
    assert rows(judged.where("kept"), "doc_id") == [(1,)]


def test_a_text_that_fails_the_base_rules_is_not_kept(spark):
    """64 good words, and a menu line of repeated ones, which fails as a line."""
    good = "\n".join(" ".join(f"word{k * n}" for n in range(1, 9)) + "." for k in (11, 13, 17, 19, 23, 29, 31, 37))
    docs = spark.createDataFrame([(1, good + "\n" + "la " * 90), (2, good)], "doc_id long, text string")
    assert rows(quality_rules(docs), "doc_id", "base_failed", "kept") == [(1, True, False), (2, False, True)]


def test_failed_lines_leave_the_text(spark):
    from corpus_pipeline import keep_good_documents

    prose = [" ".join(f"word{k * n}" for n in range(1, 9)) + "." for k in range(11, 31)]
    footer = "All rights reserved."
    short = [*prose[:6], *(f"A{k} heading without an end" for k in range(5))]  # 48 words are left of 73
    texts = ["\n".join(prose), "\n".join([*prose[:10], footer, "", *prose[10:], footer]), "\n".join(short)]
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    clean = "\n".join([*prose[:10], "", *prose[10:]])
    assert rows(quality_rules(docs), "doc_id", "kept", "kept_text") == [(0, True, texts[0]), (1, True, clean), (2, False, "\n".join(prose[:6]))]
    assert rows(keep_good_documents(spark, docs, ""), "doc_id", "text", "n_chars") == [(0, texts[0], len(texts[0])), (1, clean, len(clean))]


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://a.org", "http://A.org/x", "http://example.org/es/a?b", "https://www.example.org/en/12#x", "http://notexample.org/es/", "http://x.com/de/1", "http://x.com/fr/", "http://com.x/de/"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id int, url string, host string")
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got[0] == got[2] == ("", "", None, "allow") and got[3] == ("a.org", "", None, "allow")
    assert got[4] == ("a.org", "/x", "org/", "allow") and got[5] == ("example.org", "/es/a", "example.org/es/", "block")
    assert got[6][2:] == ("example.org/en/1", "block") and got[7][2:] == ("org/", "allow")
    assert got[8][2:] == ("com/de/", "block") and got[9][2:] == got[10][2:] == (None, "allow")


def test_licenses(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n1. Redistributions of source code must retain the above copyright notice.\n2. Redistributions in binary form must reproduce the above copyright notice."
    texts = ["Some text\nReleased under the MIT License.\nMore.", bsd, "A license to drive.", None, "", "Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert rows(find_licenses(docs), "doc_id", "license") == [(0, "MIT"), (1, "BSD-2-Clause"), (5, "Apache-2.0"), (5, "CC-BY-NC-4.0")]


GNU = "This {0} is free software{1} you can redistribute it and/or modify\nit under the terms of the GNU {2} Public License as published by\nthe Free Software Foundation{3} either version {4} of the License, or\n(at your option) any later version.\n"
NOTICES = [
    (GNU.format("program", ":", "General", ",", "3"), ["GPL-3.0-or-later"]),
    (GNU.format("program", ";", "General", ";", "2"), ["GPL-2.0-or-later"]),
    (GNU.format("library", ";", "Lesser General", ";", "2.1"), ["LGPL-2.1-or-later"]),
    (GNU.format("program", ":", "Affero General", ",", "3").replace("\n", "\n# "), ["AGPL-3.0-or-later"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("Released under the GPLv3.", ["GPL-3.0"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
    ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", ["CC0-1.0"]),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", ["CC-BY-NC-SA-4.0"]),
    ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
    ("Use of this source code is governed by a BSD-style\nlicense that can be found in the LICENSE file.", ["BSD"]),
    ('Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.', ["Apache-2.0"]),
    ("Parts are under the MIT License and licensed under the Apache License, Version 2.0.", ["Apache-2.0", "MIT"]),
    ("The software was written under pressure, with permission of the general public.", []),
]


def test_standard_license_notices(spark):
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(NOTICES)], "doc_id long, text string")
    found = find_licenses(docs).collect()
    assert [sorted(r.license for r in found if r.doc_id == k) for k in range(len(NOTICES))] == [names for _, names in NOTICES]


def test_archives_round_trip(spark):
    long, half = "é" * 60000, "a" * 1000  # made-up payloads
    pages = spark.createDataFrame([(1, "http://a/", long), (2, "http://b/", long), (3, None, half), (4, "u", half), (5, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", "WARC/1.1\r\n\r\n")], "page_id long, url string, html string")
    folder = new_run_dir(spark, "test-archives")
    write_archives(pages, folder, segment_bytes=7000)
    got = {int(r.page): (r.kind, r.refers_to, r.payload_bytes, r.digest, r.payload) for r in read_archives(spark, folder).collect()}
    for page, _, html in pages.collect():
        data = (html or "").encode()
        revisit = {1: "2", 3: "4"}.get(page, "")
        assert got[page][:4] == ("revisit" if revisit else "response", got[page][1] if not revisit else revisit, len(data), hashlib.sha1(data).hexdigest())
        assert got[page][4] == (None if revisit else data)


def test_benchmark_matches_in_any_order(spark):
    rng = random.Random(9)
    item = [f"w{rng.randint(0, 10**6)}" for _ in range(40)]
    halves = " ".join(item[20:]) + " filler text between " + " ".join(item[:20]).upper()
    texts = [" ".join(item), halves, " ".join(item[:25]), None, "", "nothing shared at all in here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item) + "."), (8, None), (9, "too short")], "item_id int, text string")
    assert rows(benchmark_matches(docs, benchmark), "id", "item_id", "covered_words", "tiles") == [(0, 7, 40, 1), (1, 7, 40, 2)]


def test_benchmark_matches_of_shuffled_short_sentences(spark):
    """Invented sentences of three to six words, in another order in half of the documents."""
    rng = random.Random(4)
    common = [f"c{k}" for k in range(60)]  # words that all texts share
    sentence = lambda: " ".join(rng.choice(common) for _ in range(rng.randint(3, 6))).capitalize() + "."
    items = [[sentence() for _ in range(8)] for _ in range(30)]
    moved = [" ".join(rng.sample(x, len(x))) for x in items]
    clean = [" ".join(sentence() for _ in range(60)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(moved + clean)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id int, text string")
    assert sorted(tuple(r) for r in benchmark_matches(docs, benchmark).select("id", "item_id").collect()) == [(k, k) for k in range(30)]


def test_tiles_do_not_overlap():
    import numpy as np

    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = (rng.integers(1, 4, n).astype(np.uint64) for n in (30, 60))
        found = tiles(a, b, 3)
        for side in (0, 1):
            used = [k for t in found for k in range(t[side], t[side] + t[2])]
            assert len(used) == len(set(used))
        assert all((a[i : i + n] == b[j : j + n]).all() for i, j, n in found)
        assert [n for *_, n in found] == sorted((n for *_, n in found), reverse=True)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(docs, model_path):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model_path)
    for r in encode_pieces(docs, model_path).collect():
        text = r.text or ""
        assert r.ids == library.encode(text) and r.decoded == library.decode(r.ids)
        assert "".join(text.encode()[a:b].decode("latin1") for a, b in zip(r.begins, r.ends)).encode("latin1").decode() == text


def test_character_map_equals_the_library():
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True)
    encoder = Encoder.__new__(Encoder)
    encoder.spec = sentencepiece_model_pb2.ModelProto.FromString(normalizer.serialized_model_proto()).normalizer_spec
    encoder.map = CharacterMap(encoder.spec.precompiled_charsmap)
    for text in ["", " a  b ", "ｱﾊﾟｰﾄ ①２３ ﬁ Ⅷ", "A　B", "é\tx\n", "㍿ 🙂"]:
        normal, source = encoder.normalize(text.encode())
        assert normal.decode() == normalizer.normalize(text) and len(source) == len(normal) + 1


def test_language_model_counts_and_held_out_gain(spark):
    rng = random.Random(2)
    pairs = [(f"{x}o", f"{x}a") for x in "bcdfghkl"]  # the first word of a pair calls for the second
    made = [(k, " ".join(w for _ in range(60) for w in rng.choice(pairs))) for k in range(300)] + [(1000, None), (1001, "unseen words")]
    tokens = {i: (t or "").split() + [None] for i, t in made}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = collections.Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    total = sum(counts.values())
    got = score_texts(spark.createDataFrame(made, "doc_id long, text string")).collect()
    for r in got:
        words = tokens[r.id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.id], len(words), sum(counts[w] > 0 for w in words), total)
        assert abs(r.base_score - base) < 1e-6 * abs(base) + 1e-9
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


def test_empty_tables(spark, model_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id int, text string")
    for result in (remove_repeated_bytes(none), remove_repeated_passages(none), near_duplicate_groups(none), quality_rules(none), find_licenses(none), encode_pieces(none, model_path), benchmark_matches(none, items), score_texts(none)):
        assert result.count() == 0
