"""Each text operator against a plain Python version, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lakeport.llm import decontamination, licenses, packing, pseudonyms, quality, repeated_strings, similarity_join, token_counts, toxicity, url_models

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PLAIN = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Made up for the tests: empty, blank, tied, repeated and oddly spaced texts.
ODD = [None, "", " \n\t ", "a", "a b\nc", "under the MIT License", "cc by nc cc-by-nc", "a " * 300, "x" * 500, "x" * 99, "é ß \x85 ▁x", "l\nl\n\n \nl\r\nl", "😀 😀#|", "UNDER THE MKT"]


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    found = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    return found + [(10**6 + i, t) for i, t in enumerate(ODD)] + [(10**6 + 8, ODD[8])]


@pytest.fixture(scope="module")
def table(spark, docs):
    # `N_WORDS` clashes with columns that some operators add.
    return spark.createDataFrame([(i, t, "s", 7) for i, t in docs], "doc_id long, text string, source string, N_WORDS int").repartition(3)


def words(pattern, text):
    return pattern.findall((text or "").translate(LOWER))


def test_empty_tables(spark, table):
    none = table.limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.find_benchmark_passages(none, items).count() == 0
    assert similarity_join.similar_texts(none, "doc_id").count() == 0
    assert repeated_strings.remove_repeats(none).count() == 0
    assert quality.judge_quality(none).count() == 0
    assert packing.pack(none, "doc_id", "N_WORDS").count() == 0
    assert token_counts.count_tokens(none, token_counts.model_path()).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(none, toxicity.train_toxicity(none, labels)).count() == 0


def test_token_counts_are_those_of_whole_texts(table):
    model = token_counts.load(token_counts.model_path())[0]
    for r in token_counts.count_tokens(table, token_counts.model_path()).collect():
        assert (r.n_bytes, r.n_tokens) == (len((r.text or "").encode()), len(model.encode(r.text or "")))


@pytest.mark.parametrize("block_words", [10**6, 200])
def test_benchmark_passages(spark, table, docs, sf0001, block_words):
    items = [(str(r.item_id), r.text) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    items += [("short", "a b"), ("blank", ""), ("null", None), (None, "of the"), ("short", "x")]
    windows = defaultdict(set)
    for name, text in items:
        w = words(ALNUM, text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i : i + n])].add(name)
    want = Counter()
    for i, text in docs:
        w, hits, names = words(ALNUM, text), set(), set()
        for n in set(map(len, windows)):
            for j in range(len(w) - n + 1):
                if found := windows.get(tuple(w[j : j + n])):
                    hits |= set(range(j, j + n))
                    names |= found
        want[i, len(w), tuple(sorted(hits)), tuple(sorted(names - {None}))] += 1
    got = decontamination.find_benchmark_passages(table, spark.createDataFrame(items, "item_id string, text string"), block_words=block_words)
    assert Counter((r.doc_id, r.n_words, tuple(r.hits), tuple(r["items"])) for r in got.collect()) == want


def test_license_places(table, docs):
    texts = dict(docs)
    for r in licenses.scan_licenses(table, keep=["doc_id"]).collect():
        w, hits = words(ALNUM, texts[r.doc_id]), []
        for phrase, label in licenses.BASE_PHRASES.items():
            p = phrase.split()
            hits += [(i, label) for i in range(len(w)) if w[i : i + len(p)] == p]
        first, last = (min(hits)[0], max(hits)[0]) if hits else (None, None)
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (len(w), len(hits), first, last, sorted({x for _, x in hits}))


def test_license_inside_a_longer_one_is_dropped(spark):
    df = spark.createDataFrame([("Licensed under CC BY-SA 4.0.",), ("GNU Lesser General Public License v3",)], "text string")
    assert [r["labels"] for r in licenses.scan_licenses(df).collect()] == [["cc-by-sa"], ["lgpl-3"]]


def test_quality_measures(table, docs):
    texts = dict(docs)
    for r in quality.judge_quality(table).collect():
        text = texts[r.doc_id] or ""
        w = PLAIN.findall(text)
        runs = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        count = Counter(runs)
        again = {i + j for i, x in enumerate(runs) if count[x] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if PLAIN.search(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w)) and not (r.base_failed and r.kept)


def test_failing_documents_of_a_poor_host_go(spark):
    # Made-up documents: one in ten has too many symbols, at the poor host four in ten.
    plain = " ".join(f"word{i}" for i in range(40))
    rows = [(100 * h + i, f"host{h}", plain + " ####" * 3 if i % 10 < (4 if h == 7 else 1) else plain) for h in range(10) for i in range(100)]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == {700 + i for i in range(100) if i % 10 < 4}


@pytest.mark.parametrize(("length", "crowd"), [(100, 20_000), (200, 20_000), (300, 20_000), (100, 1), (100, 5), (200, 30)])
def test_repeated_strings(table, docs, length, crowd):
    seen, want = set(), Counter()
    for i, text in sorted(docs, key=lambda x: x[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for j in range(len(data) - length + 1):
            if data[j : j + length] in seen:
                gone[j : j + length] = True
            seen.add(data[j : j + length])
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        want[i, len(data), int(gone.sum()), int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()), hashlib.sha256(kept).digest()] += 1
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).digest()) for r in repeated_strings.remove_repeats(table, length=length, crowd=crowd).collect())
    assert got == want


def test_merge_is_a_sort():
    rng = np.random.default_rng(1)
    runs = [np.unique(rng.integers(97, 99, (n, 6), dtype=np.uint8), axis=0) for n in (40, 1, 17, 30, 5)]
    coded = [repeated_strings.front_coded(x) for x in runs]
    last, out = b"", []
    sources = [[row for _, row in repeated_strings.decoded(*x, 6)] for x in coded]
    for run, shared in repeated_strings.merge([repeated_strings.decoded(*x, 6) for x in coded]):
        row = sources[run].pop(0)
        assert shared == len(os.path.commonprefix([last, row]))
        out.append(last := row)
    assert out == sorted(x.tobytes() for run in runs for x in run)


@pytest.mark.parametrize(("k", "percent"), [(4, 85), (5, 80)])
def test_similar_texts(table, docs, k, percent):
    sets = {}
    for i, text in docs:
        w = words(PLAIN, text)
        sets[i] = {tuple(w[j : j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    root, rows_of = {i: i for i in sets}, Counter(i for i, _ in docs)
    n_links = Counter({i: n - 1 for i, n in rows_of.items() if sets[i]})

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in sets.items():
        for j, y in sets.items():
            if j < i and 100 * len(x & y) >= percent * len(x | y) > 0:
                n_links[i] += rows_of[j]
                n_links[j] += rows_of[i]
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    rows = similarity_join.similar_texts(table, "doc_id", k=k, percent=percent).collect()
    first = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        first.setdefault(r["class"], r.doc_id)
        assert (r.n_shingles, r.n_links) == (len(sets[r.doc_id]), n_links[r.doc_id])
        assert (r.doc_id if r["class"] is None else first[r["class"]]) == find(r.doc_id)


def test_toxicity_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.document_toxicity(spark, sf001)
    assert scored.count() == docs.count() and scored.where("score is null or score < 0 or score > 1").isEmpty()
    rows = scored.where("held_out").join(labels, "doc_id").select("score", "toxic").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == y] for y in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.7
    assert np.mean([b >= 0.7 for b in clean]) < 0.02


@pytest.mark.parametrize("max_rows", [20_000, 200])
def test_toxicity_does_not_depend_on_the_sample(spark, max_rows):
    # Made-up labels: a tenth is toxic, and the texts don't tell which.
    docs = spark.createDataFrame([(i, "one page") for i in range(2000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(2000)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels, max_rows=max_rows)
    assert abs(toxicity.score_toxicity(docs.limit(1), model).first().score - 0.1) < 0.05


def test_pair_that_is_toxic_only_together():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 2, (2, 3000))
    terms = [np.array([x for x in (1 * p, 2 * q, 3) if x]) for p, q in zip(a, b, strict=True)]
    first = np.concatenate([[0], np.cumsum([len(x) for x in terms])])
    model = toxicity.fit(np.concatenate(terms), first, (a == b).astype(float), 4, decay=0.0, rate=0.2)
    assert np.mean((model.score(np.concatenate(terms), first) > 0.5) == (a == b)) > 0.95


def test_url_rules(spark):
    urls = {"http://a.net/es/": "net/es/", "http://a.net/es": None, "https://x.Example.com/en/1?q": "example.com/en/", "http://www.example.com/en/": "www.example.com/en/", "http://xexample.com/en/": "com/", "plain": None, "": None, None: None}
    df = spark.createDataFrame([(u, 1) for u in urls], "url string, HOST int")
    assert {r.url: r.rule for r in url_models.judge_urls(df, url_models.PAGE_RULES).collect()} == urls


def test_models_judge_by_what_no_rule_names(spark):
    # Made-up addresses: only hosts under .net with a casino are bad, and rules cover a part of them.
    rules = [("com", "/", "allow"), ("net", "/es/", "block")]
    urls = [f"http://garden{i}.com/{x}/page{i}" for i in range(300) for x in ("en", "es")] + [f"http://casino{i}.net/es/page{i}" for i in range(300)]
    asked = {f"http://{name}{i}.{top}/en/page{i}": verdict for i in range(300, 320) for top in ("net", "org") for name, verdict in (("garden", "allow"), ("casino", "block"))}
    rows = url_models.judge_urls(spark.createDataFrame([(u,) for u in [*urls, *asked]], "url string"), rules).where("rule is null").collect()
    assert {r.url: r.verdict for r in rows} == asked


def test_sites_with_some_blocked_pages_keep_the_others(spark):
    # Made-up addresses: sites under .net are like those under .com, but only their blocked pages are ruled.
    rng = np.random.default_rng(3)
    names = ["".join(rng.choice(["ta", "re", "mi", "so", "lu"], 5)) for _ in range(80)]
    urls = [f"http://{name}.{'net' if i % 2 else 'com'}/{x}/{j}" for i, name in enumerate(names) for x in ("en", "es") for j in range(20)]
    judged = url_models.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), [("com", "/", "allow"), ("net", "/es/", "block")])
    open_pages = judged.where("rule is null")
    assert open_pages.where("verdict = 'block'").count() < 0.1 * open_pages.count()


def test_packing_keeps_every_token(spark):
    sizes = [0, None, 9000, 4096, 5, 5, 700, 513, 1]
    rows = packing.pack(spark.createDataFrame(list(enumerate(sizes)), "doc_id int, n int").repartition(2), "doc_id", "n").collect()
    pieces, room = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id] += range(r.start, r.start + r.n_tokens)
        if r.n_tokens:
            room[r.sequence, r.sequence_length] += range(r.place, r.place + r.n_tokens)
    assert {i: sorted(x) for i, x in pieces.items()} == {i: list(range(n or 0)) for i, n in enumerate(sizes)}
    for (_, length), places in room.items():
        assert sorted(places) == list(range(len(places))) and length == min(x for x in packing.SEQUENCE_LENGTHS if x >= len(places))


def test_pseudonyms_keep_their_format():
    key = b"k" * 32
    assert sorted(pseudonyms.permute(x, 1000, key, "t") for x in range(1000)) == list(range(1000))
    # Made-up values of each kind.
    for value, kind in {"4337166598464399": "card", "31/12/1999": "date", "GB82 WEST 1234 5698 7654 32": "iban", "17.252.227.210": "ip", "a.b@mail.example.com": "email", "+1 (632) 555-4827": "phone", "078-05-1120": "ssn"}.items():
        text, kinds = pseudonyms.replace_all(f"see {value}, {value}.", key)
        new = text[4 : 4 + len(value)]
        assert kinds == [kind, kind] and new != value and text == f"see {new}, {new}."
        assert pseudonyms.replace_all(new, key)[1] == [kind]
    for value in ("2023-02-30", "1234567890123456", "300.1.1.1"):
        assert pseudonyms.replace_all(value, key) == (value, [])


def test_numbers_are_found_beside_other_text():
    key = b"k" * 32
    # Made-up card and account numbers, with what often stands beside them.
    for value, kind in {"4337166598464399": "card", "4337 1665 9846 4399": "card", "BE68539007547034": "iban", "BE68 5390 0754 7034": "iban"}.items():
        alone = pseudonyms.replace_all(value, key)[0]
        for form in ("{} 12/27", "{} 123", "{}-123", "{} EUR", "{} BIC", "{}-", "12 {}", "AB12 CDEF GHIJ {}"):
            assert pseudonyms.replace_all(form.format(value), key) == (form.format(alone), [kind])


def test_url_models_count_every_context(spark):
    # Addresses made up for the test.
    urls = [(f"http://{w}.org/{i}/{w}", g) for i in range(40) for g, w in enumerate(("news", "shop", "wiki", "spam"))]
    order, lean = 3, 4.0
    models = url_models.train_models(spark.createDataFrame(urls, "url string, kind int").repartition(3), "url", "kind", 4, order)

    def padded(text):
        return [-1] * order + list(text.encode())

    counts = [Counter() for _ in range(4)]
    for url, g in urls:
        x = padded(url)
        for i in range(order, len(x)):
            counts[g].update([tuple(x[i - n : i]) for n in range(order + 1)])
            counts[g].update([(*x[i - n : i], "then", x[i]) for n in range(order + 1)])

    def likelihood(g, text):
        x, total = padded(text), 0.0
        for i in range(order, len(x)):
            p = 1 / 256
            for n in range(order + 1):
                p = (counts[g][(*x[i - n : i], "then", x[i])] + lean * p) / (counts[g][tuple(x[i - n : i])] + lean)
            total += np.log(p)
        return total / len(text.encode())

    asked = ["http://news.org/7/wiki", "é", "spam" * 50]
    got = url_models.score_urls(spark.createDataFrame([(u,) for u in asked], "url string"), models, "url", ["a", "b"]).collect()
    for r in got:
        assert r.a == pytest.approx(likelihood(1, r.url) - likelihood(0, r.url))
        assert r.b == pytest.approx(likelihood(3, r.url) - likelihood(2, r.url))


def test_personal_data_in_very_long_runs_takes_seconds():
    # Made-up runs: a megabyte each of hexadecimal digits, digits, and almost mail addresses.
    for text in ("deadbeef" * 125_000, "1234567890" * 100_000, "x@" + "b" * 1_000_000, "a@" * 500_000):
        started = time.time()
        assert pseudonyms.FIND.search(text) is None
        assert time.time() - started < 20


BSD = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions are met:\n 1. Redistributions of source code must retain the above copyright notice."
REAL_WORDINGS = {
    "// SPDX-License-Identifier: MIT": "mit",
    "# SPDX-License-Identifier: Apache-2.0": "apache-2",
    "/* SPDX-License-Identifier: BSD-3-Clause */": "bsd-3-clause",
    "SPDX-License-Identifier: GPL-2.0-only": "gpl-2",
    "SPDX-License-Identifier: LGPL-3.0-or-later": "lgpl-3",
    "SPDX-License-Identifier: MPL-2.0": "mpl-2",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "gpl-3",
    "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "lgpl-2.1",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal": "mit",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    BSD: "bsd-2-clause",
    BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without permission.": "bsd-3-clause",
    "Licensed under the Apache License, Version 2.0 (the \"License\");": "apache-2",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "Altered source versions must be plainly marked as such, and must not be misrepresented": "zlib",
    "Permission is granted to the user to redistribute the altered text": "",
}


def test_real_licence_wordings(spark):
    df = spark.createDataFrame([(t,) for t in REAL_WORDINGS], "text string")
    assert {r.text: ",".join(r.labels) for r in licenses.scan_licenses(df).collect()} == REAL_WORDINGS


@pytest.mark.parametrize("most_tokens", [1 << 24, 3000])
def test_packed_sequences_hold_whole_texts(table, docs, most_tokens):
    model = token_counts.load(token_counts.model_path())[0]
    rows = packing.pack_texts(table, "doc_id", token_counts.model_path(), lengths=(64, 256), most_tokens=most_tokens).collect()
    found, numbers = defaultdict(list), [r.sequence for r in rows if r.sequence is not None]
    assert len(set(numbers)) == len(numbers)
    for r in rows:
        assert sum(r.n_tokens) == len(r.tokens) <= (r.sequence_length or 0)
        assert r.sequence is None or r.sequence_length == min(x for x in (64, 256) if x >= len(r.tokens))
        at = 0
        for name, start, n in zip(r.doc_id, r.start, r.n_tokens, strict=True):
            found[name].append((start, r.tokens[at : at + n]))
            at += n
    repeated = {i for i, n in Counter(i for i, _ in docs).items() if n > 1}
    for i, text in docs:
        pieces = sorted(found[i])
        if i in repeated:
            pieces = pieces[::2]
        assert [x for _, ids in pieces for x in ids] == model.encode(text or "")


def test_packing_encodes_each_word_once(monkeypatch):
    asked = []
    encode = token_counts.encode_pre_tokens
    monkeypatch.setattr(token_counts, "encode_pre_tokens", lambda model, texts: asked.extend(texts) or encode(model, texts))
    path, known = token_counts.model_path(), token_counts.TokenTable(most=50)
    model = token_counts.load(path)[0]
    texts = ["some words", "words  some\nwords", "", None, " ", *ODD]
    for _ in range(2):
        found = list(token_counts.text_tokens(pa.array(texts, pa.string()), path, known))
        assert [x.tolist() for x in found] == [model.encode(x or "") for x in texts]
    assert known.used > known.most  # so it begins anew
    asked.clear()
    known = token_counts.TokenTable()
    for _ in range(2):
        list(token_counts.text_tokens(pa.array(texts, pa.string()), path, known))
    assert len(asked) == len(set(asked))


def test_stretches_around_crowded_anchors_need_no_shuffle(spark):
    # Made-up texts: one passage in all of them, and two equal texts.
    passage = "".join(f"{i} green bottles " for i in range(12))
    texts = spark.createDataFrame([(1, 10, passage), (2, 20, f"So {passage}"), (3, 10, passage)], "id long, text_hash long, text string").coalesce(1)
    hashes = repeated_strings.anchors(np.frombuffer(passage.encode(), np.uint8), np.array([0, len(passage)]), 100)[1]
    found = repeated_strings.crowded_stretches(texts, hashes, 100)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    rows = found.collect()
    assert {(r.id, r.text_hash) for r in rows} == {(1, 10), (2, 20)}
    whole = {1: passage, 2: f"So {passage}"}
    assert all(whole[r.id].encode()[r.start :].startswith(r.bytes) for r in rows)
