"""The operators on small tables with odd rows, against plain Python and brute force."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsloom.llm import (
    digests, embeddings, language_id, language_model, licenses, mixing, packing, quality, simhash, urls,
)

# Extra columns whose names the operators use themselves.
DOCS = "doc_id long, text string, source string, size long, place string, label int, word string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

WORDS = ["river", "stone", "café", "Under", "the", "light", "of", "a", "slow", "morning", "über", "walks"]


def some_text(seed, n):
    draw = np.random.default_rng(seed)
    return " ".join(draw.choice(WORDS, n))


@pytest.fixture(scope="module")
def texts():
    base = some_text(1, 300)
    return [
        (1, base), (2, base), (3, base.replace("river", "rivers", 1)), (4, None), (5, ""), (6, " \t\n"), (7, "one"),
        (7, "one"), (7, "two words"), (None, "no id at all"), (8, "Licensed under the MIT License. CC BY-NC 4.0"),
        (9, some_text(2, 20_000)), (10, "!!! 123 ???"), (11, some_text(3, 40)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "b", "a"][n % 3], -1, "x", 7, "w") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).checkpoint()


def roots(n, linked):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_links_all_near_prints(docs, texts):
    got = Counter((r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect())
    prints = [plain_simhash(t) for _, t in texts]
    n = len(texts)
    root = roots(n, [(a, b) for a in range(n) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2])
    least = defaultdict(lambda: None)
    for i, (doc_id, _) in enumerate(texts):
        if doc_id is not None:
            least[root[i]] = min(doc_id, least[root[i]] or doc_id)
    assert got == Counter((d, f"{prints[i]:016x}", least[root[i]]) for i, (d, _) in enumerate(texts))


def test_covering_masks_and_links_in_a_hot_bucket(spark):
    values = [0] + [1 << a | 1 << b for a in range(0, 64, 7) for b in range(a)] + [0x0F0F0F0F, 0x0F0F0F0F ^ 7]
    masks = simhash.covering_masks(2)
    assert all(any(not (m >> a & 1 or m >> b & 1) for m in masks) for a in range(64) for b in range(64))
    frame = spark.createDataFrame([(simhash._signed(v),) for v in values], "fingerprint long")
    edges = [tuple(r) for r in simhash.near_links(frame).collect()]
    place = {simhash._signed(v): i for i, v in enumerate(values)}
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 2 for a, b in edges)
    near = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 2]
    assert roots(len(values), [(place[a], place[b]) for a, b in edges]) == roots(len(values), near)


def test_one_of_each_group_stays(docs):
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(1) == 1 and 2 not in ids and ids.count(7) == 2


def test_quality_learns_and_handles_odd_texts(spark, docs):
    # Made-up examples: shouting is poor, plain text is good.
    examples = [(some_text(i, 30) if i % 2 else some_text(i, 30).upper().replace(" ", "!! "), i % 2) for i in range(300)]
    frame = spark.createDataFrame([*examples, (None, 1), ("x", None)], "text string, label int")
    score = quality.scorer(spark, quality.learn(frame))
    new = spark.createDataFrame([(some_text(999, 50),), (some_text(998, 50).replace(" ", "!! "),)], "text string")
    good, poor = [r[0] for r in new.select(score("text")).collect()]
    assert good > 0.7 and poor < 0.3
    assert all(0 <= r[0] <= 1 for r in docs.select(score("text")).collect())
    assert np.all(quality.learn(frame.limit(0)) == 0)


def test_digests_follow_the_order_of_ids(docs, texts):
    import hashlib

    rows = digests.digests(docs).collect()
    assert len(rows) == len(texts)
    order = sorted(((d, t or "") for d, t in texts), key=lambda x: (x[0] is not None, x[0] or 0, x[1].encode()))
    expected = Counter()
    for i, (doc_id, text) in enumerate(order):
        half, following = len(text) // 2, order[(i + 1) % len(order)][1]
        changed = text[:len(text) - half] + following[:half]
        expected[doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == expected
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints[1] == prints[2] and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)


def test_embeddings_match_brute_force(spark, monkeypatch):
    # A small first draw, so that the table isn't compared as a whole.
    monkeypatch.setattr(embeddings, "AUDITED", 300)
    monkeypatch.setattr(embeddings, "LINKED", 100)
    draw = np.random.default_rng(0)
    centres = draw.standard_normal((40, 16))
    vectors = [centres[i % 40] + draw.standard_normal(16) * (0.1 if i % 3 else 0.6) for i in range(600)]
    rows = [(i, [float(x) for x in np.float32(v)], i % 2) for i, v in enumerate(vectors)]
    odd = [(600, None, 0), (601, [0.0] * 16, 0), (602, [float("nan")] * 16, 0), (603, rows[0][1], None), (604, [], 0),
           (605, [None] * 16, 0), (606, [1.0, 2.0], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicates(frame).collect()}
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    links = (units @ units.T >= 0.93) & (np.arange(600)[:, None] % 2 == np.arange(600) % 2) & ~np.eye(600, dtype=bool)
    root = roots(600, [tuple(x) for x in np.argwhere(links)])
    assert got == {i: (int(links[i].sum()), root[i], root[i] == i) for i in range(600)} | {r[0]: (0, r[0], True) for r in odd}


def lone_pairs(spark, n, n_pairs):
    """Random vectors, of which the first ``n_pairs`` have one partner each at a cosine of about 0.95."""
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((n, 64))
    partners = vectors[:n_pairs] + draw.standard_normal((n_pairs, 64)) * 0.32
    rows = [(i, v.tolist(), 0) for i, v in enumerate([*vectors, *partners])]
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    linked = int((np.einsum("ij,ij->i", units[:n_pairs], units[n:]) >= 0.93).sum())
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), linked


def test_lone_pairs_of_embeddings_are_linked(spark, monkeypatch):
    # With small blocks, a small table is split by as many planes as a large one.
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    frame, linked = lone_pairs(spark, 4000, 800)
    found = embeddings.near_duplicates(frame).where("n_links > 0").count() / 2
    assert linked > 600 and 0.97 * linked <= found <= linked


def test_few_links_of_embeddings_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    frame, linked = lone_pairs(spark, 4000, 30)
    found = embeddings.near_duplicates(frame).where("n_links > 0").count() / 2
    assert linked > 20 and found == linked


def test_licenses(spark, docs):
    cases = {
        1: ("under the MIT license, under-the-mit-license", 8, 2, 0, 4, "mit", "mit"),
        2: ("Apache License, Version 2.0; cc by nc cc by nc", 11, 3, 0, 8, "apache-2,cc-by-nc", "apache-2,cc-by-nc"),
        3: ("licensed under the GNU General Public License, version 3.", 9, 0, None, None, "", "gpl-3"),
        4: (None, 0, 0, None, None, "", ""), 5: ("...", 0, 0, None, None, "", ""),
        6: ("beneath the mit license plates K", 6, 0, None, None, "", "mit"),
    }
    frame = spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "doc_id long, text string")
    for r in licenses.detect(frame).collect():
        assert tuple(r)[1:7] == cases[r.doc_id][1:], r
    assert licenses.detect(docs).count() == docs.count() and len(licenses.rules()) > 200


def labels_of(spark, cases):
    frame = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    return {cases[r.doc_id]: r.labels for r in licenses.detect(frame).collect()}


def test_licenses_without_the_word_license(spark):
    cases = {"Released under GPL-3.0": "gpl-3", "Distributed under the BSD 3-Clause terms": "bsd-3", "released under water": ""}
    assert labels_of(spark, list(cases)) == cases


def test_license_families_texts_and_headers(spark):
    cases = {
        "licensed under the GPL": "gpl", "BSD license": "bsd", "Apache License": "apache",
        "licensed under the GNU GPL v3": "gpl-3", "Apache License, Version 2.0": "apache-2", "3-clause BSD license": "bsd-3",
        "GNU Lesser General Public License": "lgpl", "under the GNU GPL version 2 license": "gpl-2",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": "boost",
        "Redistribution and use in source and binary forms, with or without modification": "bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that": "isc",
        "modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License": "gpl-3",
        "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2", "neither the names of the people": "",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products": "bsd-3",
        "Apache License v2": "apache-2", "GPL license version 3": "gpl-3", "BSD License (3-clause)": "bsd-3",
        "GNU Lesser General Public License, version 2.1": "lgpl-2", "under the GPL license 20 years ago": "gpl",
        "they took artistic license": "", "under the Artistic License": "artistic", "we license open software": "",
    }
    assert labels_of(spark, list(cases)) == cases


def test_packing_keeps_every_id_once(docs, texts):
    rows = packing.pack(docs, TOKENIZER, window=256).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id, r.doc_tokens].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END]
        found = sorted(pieces[doc_id, len(ids)])
        assert ids in ([found[0][1]] if len(found) == 1 else [f[1] for f in found] + [sum((f[1] for f in found), [])])
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and int(ends[-1]).bit_count() == 1


def test_special_tokens_are_read_as_the_tokenizer_does():
    words, tokenizer = packing.WordTokens(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    texts = ["a <|endoftext|> b", "A<|endoftext|>.b", "<|startoftext|><|endoftext|>", "a <|ENDOFTEXT|> b <|endoftext", "", "plain"]
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in words.ids([t.encode() for t in texts])]
        assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_are_kept_once_whatever_punctuation_follows():
    words, tokenizer = packing.WordTokens(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    before = len(words.words)
    # Made-up texts; one has a byte that is no UTF-8.
    texts = [b"End end. end, (end)", None, b"...", "\u00e9t\u00e9 \u00c9T\u00c9! don't 3.14 x\u4e2d".encode(), b"en\xffd. end"]
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in words.ids(texts)]
        assert found == [tokenizer.encode((t or b"").decode("utf-8", "replace"), add_special_tokens=False).ids for t in texts]
    list(words.ids([b"end! end? end;"]))
    kept = words.words.cast(pa.large_binary()).to_pylist()[before:]
    assert len(kept) == len(set(kept)) and b"end" in kept and not any(w.startswith(b"end") for w in kept if w != b"end")


def test_copies_share_a_sequence_only_if_nothing_else_fills_it():
    def sequences(pieces):
        packer = packing.Packer(64, 0)
        for i, (text, size) in enumerate(pieces):
            packer.add(i, np.full(size, text, "<u4").tobytes())
        packer.finish()
        held = defaultdict(list)
        for row in packer.done:
            held[row[5]].append(row[7])
        assert sum(len(ids) for parts in held.values() for ids in parts) == 4 * sum(size for _, size in pieces)
        return held.values()

    copied = [(text, 16) for text in range(40) for _ in range(3)]
    assert all(len(set(parts)) == len(parts) == 4 for parts in sequences(copied))
    # Many equal pieces have to share.
    assert len(sequences([(1, 1)] * 640)) == 10
    sequences([(1, 3)] * 500 + [(2, 50)] * 3 + [(3, 40)])


def test_fill_finds_the_closest_sum():
    assert sum(n * k for n, k in packing.fill(10, [(7, 1), (4, 2), (3, 1)])) == 10
    assert packing.fill(9, [(10, 3)]) == [] and packing.fill(9, [(4, 5)]) == [(4, 2)]


def test_urls(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "com/fr/")]
    cases = {
        "https://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://casino.org/x": ("casino.org", "/x", "org/", "allow"), "http://casino.net": ("casino.net", "", None, "block"),
        "http://free-win.net/#a": ("free-win.net", "/", None, "block"), "http://free.net/a": ("free.net", "/a", None, "allow"),
        "http://casinos.net/": ("casinos.net", "/", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://myorg/": ("myorg", "/", None, "allow"),
    }
    frame = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    for r in urls.judge(frame, rules).collect():
        assert tuple(r)[1:5] == list(cases.values())[r.page_id]


def test_language_model_base_scores(docs, texts):
    rows = language_model.score(docs, F.col("doc_id") != 3).collect()
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [""]
    counts = Counter(w for d, t in texts if d not in (3, None) for w in split(t))
    total, scale = sum(counts.values()), np.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    expected = sorted((str(d), round(sum(np.log10(counts[w] + 0.5) - scale for w in split(t)), 5)) for d, t in texts)
    assert sorted((str(r.doc_id), round(r.base_score, 5)) for r in rows) == expected
    assert all(r.train_tokens == total and r.score < 0 for r in rows)


def test_languages(spark, docs):
    # Invented languages with their own syllables.
    sounds = {"aa": ["tor", "lin", "mek"], "bb": ["ouv", "éri", "ssa"]}
    say = lambda lang, i: " ".join("".join(np.random.default_rng([i, j]).choice(sounds[lang], 3)) for j in range(20))
    known = spark.createDataFrame([(i, say(l, i), l) for i in range(60) for l in sounds], "doc_id long, text string, lang string")
    found = language_id.identifier(spark, language_id.learn(known, F.col("lang")))
    new = spark.createDataFrame([(l, say(l, i)) for i in range(100, 120) for l in sounds], "lang string, text string")
    assert all(r.lang == r.f.lang for r in new.select("lang", found("text").alias("f")).collect())
    odd = {r.text: r.f.lang for r in docs.select("text", found("text").alias("f")).collect()}
    assert {odd[t] for t in (None, "", " \t\n", "!!! 123 ???")} == {"und"} and odd["one"] != "und"


def test_mix_comes_near_its_targets(spark, docs):
    rows = [(i, "w " * (i % 50), "abcd"[min(i % 7, 3)]) for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(frame).groupBy("source").agg(F.max("target"), F.sum("taken"), F.max("source_size")).collect()
    for _, target, taken, size in found:
        assert abs(taken - target) <= 50 and target <= 3 * size
    assert sum(r[1] for r in found) == pytest.approx(sum(i % 50 for i in range(4000)))
    again = {tuple(r) for r in mixing.mix(frame.repartition(7)).collect()}
    assert again == {tuple(r) for r in mixing.mix(frame).collect()}
    taken = mixing.mix(docs)
    assert mixing.mixed(docs).count() == taken.agg(F.sum("times")).first()[0] and mixing.mixed(docs).columns == docs.columns


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    pages = spark.createDataFrame([], "page_id long, url string")
    results = [
        simhash.near_duplicates(none), digests.digests(none), embeddings.near_duplicates(vectors), licenses.detect(none),
        packing.pack(none, TOKENIZER), urls.judge(pages, []), language_model.score(none, F.lit(True)), mixing.mix(none),
        mixing.mixed(none), simhash.keep_one_of_each_group(none),
    ]
    assert all(r.count() == 0 for r in results)
