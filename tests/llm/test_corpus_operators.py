"""Corpus operators on small rows with odd ones among them: null, empty and very long
texts, copies, columns whose names the operators use themselves, and empty tables. All
texts are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chainlens.llm import (chat, decontaminate, licenses, lm_score, near_dedup, packing, quality, tokens, toxicity,
                           url_filter)

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR has no tokenizer")


def sentence(seed: int, n: int) -> list[str]:
    random = np.random.default_rng(seed)
    return ["w" + "".join(random.choice(list("abcdefgh"), 4)) for _ in range(n)]


BASE = sentence(1, 200)
ROWS = [
    (1, " ".join(BASE)), (2, " ".join(BASE)), (3, " ".join([*BASE[:100], "changed", *BASE[101:]])),
    (4, " ".join(sentence(2, 200))), (5, None), (6, ""), (7, " \n\t "), (8, "two words"), (9, "Two  WORDS"),
    (10, " ".join(["again and"] * 60)), (11, "long " * 30_000), (12, "é<|endoftext|>ß it's\x00 ok"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns named like the operators' own come along."""
    return (spark.createDataFrame(ROWS, "doc_id bigint, text string").repartition(3)
            .withColumns({"n_words": F.lit("x"), "score": F.lit("y"), "measures": F.lit(1), "component_id": F.lit(2),
                          "lang": F.when(F.col("doc_id") % 2 == 0, F.lit("en"))}))


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def by_id(df):
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r for r in rows}


def test_quality_measures_equal_a_plain_count(spark, docs, nothing):
    found = by_id(quality.rule_ledger(docs))
    for doc_id, text in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places = {}
        for i in range(len(words) - 2):
            places.setdefault(tuple(words[i:i + 3]), []).append(i)
        again = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(3)}
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
    kept = quality.drop_low_quality(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 4}
    assert quality.rule_ledger(nothing).count() == 0
    effect = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality.ablation(quality.rule_ledger(docs)).collect()}
    assert effect["too_few_words"][0] == 6 and effect["repeated_windows"][0] == 2


def test_near_duplicates_form_groups(spark, docs, nothing):
    found = {k: r.component_id for k, r in by_id(near_dedup.near_duplicates(docs, 85)).items()}
    assert found == {k: {2: 1, 3: 1, 9: 8}.get(k, k) for k, _ in ROWS}
    assert {r.doc_id for r in near_dedup.drop_near_duplicates(docs).collect()} == {k for k, _ in ROWS} - {2, 3, 9}
    assert near_dedup.near_duplicates(nothing).count() == 0


def overlap_met(x: set, y: set, percent: int) -> bool:
    return 100 * len(x & y) >= percent * len(x | y)


def edited_copies(n: int, most_edits: int) -> list[list[str]]:
    """Copies of one text, each with up to ``most_edits`` words changed."""
    random = np.random.default_rng(5)
    copies = []
    for i in range(n):
        words = list(BASE)
        for k in random.choice(200, random.integers(0, most_edits + 1), replace=False):
            words[k] = f"edit{random.integers(0, 2)}at{k}" if k % 2 else f"own{i}at{k}"
        copies.append(words)
    return copies


def test_no_pair_across_groups_is_missed(spark):
    sets = near_dedup.shingle_sets(pa.array([" ".join(c) for c in edited_copies(80, 12)]))
    rows = [(i, i % 7, s.tobytes()) for i, s in enumerate(sets)]
    texts = spark.createDataFrame(rows, "rep bigint, group bigint, shingles binary").repartition(4)
    found = {tuple(r) for r in near_dedup.pairs_across_groups(texts, 85).collect()}
    wanted = {(i, j) for j in range(80) for i in range(j)
              if i % 7 != j % 7 and overlap_met(set(sets[i].tolist()), set(sets[j].tolist()), 85)}
    assert wanted and wanted <= found and len(found) < 80 * 79 / 4


def test_crowded_buckets_lose_no_link(spark):
    copies = edited_copies(90, 14)
    sets = [{tuple(c[k:k + 5]) for k in range(len(c) - 4)} for c in copies]
    group = list(range(len(copies)))
    for j in range(len(copies)):
        for i in range(j):
            if overlap_met(sets[i], sets[j], 85) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(copies)], "doc_id bigint, text string")
    found = by_id(near_dedup.near_duplicates(docs, 85))
    assert len(set(group)) > 1 and [found[i].component_id for i in range(len(copies))] == group


def test_signatures_estimate_the_overlap():
    random = np.random.default_rng(0)
    sets = []
    for _ in range(200):
        items = random.integers(0, 2 ** 63, 120).astype(np.uint64)
        sets += [np.sort(items[:100]), np.sort(items[20:])]
    ranks = near_dedup.super_min_hash(sets, 64)
    assert abs((ranks[::2] == ranks[1::2]).mean() - 80 / 120) < 0.02


def test_a_chain_of_links_is_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51)], "a bigint, b bigint").repartition(5)
    found = {r.node: r.component for r in near_dedup.linked_groups(links).collect()}
    assert found == {**dict.fromkeys(range(1, 31), 0), 51: 50}


@pytest.mark.parametrize("block_bytes", [decontaminate.BLOCK_BYTES, 40])
def test_matches_are_the_longest_and_in_place(spark, docs, block_bytes):
    bench = spark.createDataFrame([(1, "x " + " ".join(BASE[50:65]).upper() + " y"), (2, None), (3, ""), (4, "two words"),
                                   (None, " ".join(BASE[:9]))], "item_id bigint, text string")
    found = by_id(decontaminate.find_matches(docs, bench, block_bytes=block_bytes))
    spans = {k: sorted((m.item_id or "", m.doc_word, m.item_word, m.n_words) for m in r.matches) for k, r in found.items()}
    assert spans[1] == spans[2] == spans[3] == [("", 0, 0, 9), ("1", 50, 1, 15)]
    assert spans[8] == spans[9] == [("4", 0, 0, 2)] and not spans[4] and not spans[5]
    row = by_id(decontaminate.contamination(docs, bench))[1]
    assert (row.n_words, row.n_hit, row.n_items, row.longest_match) == (200, 24, 1, 15)
    kept = decontaminate.drop_contaminated(docs, bench, block_bytes=block_bytes)
    assert kept.columns == docs.columns and kept.count() == len(ROWS) - 5
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == len(ROWS)


@pytest.mark.parametrize("block_bytes", [decontaminate.BLOCK_BYTES, 60])
def test_contamination_equals_a_search_for_every_window(spark, block_bytes):
    """Random texts of few words, so that passages repeat and overlap; ids repeat too."""
    random = np.random.default_rng(8)

    def texts(n, longest):
        return [" ".join(random.choice(list("abc"), int(random.integers(0, longest)))) for _ in range(n)]

    rows = [(None if i % 9 == 0 else i // 2, t) for i, t in enumerate([*texts(60, 80), None])]
    items = [*enumerate(texts(25, 14)), (3, "a b"), (None, "c c c c"), (99, None)]
    expected = []
    for doc_id, text in rows:
        words, hit, matched = (text or "").split(), set(), set()
        for item_id, item in items:
            item = (item or "").split()
            size = min(6, len(item))
            wanted = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if item else set()
            places = [k for k in range(len(words) - size + 1) if tuple(words[k:k + size]) in wanted]
            hit.update(k + j for k in places for j in range(size))
            matched.update([str(item_id)] if places and item_id is not None else [])
        digest = hashlib.sha256(",".join(sorted(matched)).encode()).hexdigest()
        expected.append((doc_id or -1, len(words), len(hit), len(matched), digest, bool(hit)))
    found = decontaminate.find_matches(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3),
                                       spark.createDataFrame(items, "item_id bigint, text string"), 6, block_bytes)
    found = decontaminate.summarized(found).drop("longest_match")
    assert sorted((r[0] or -1, *r[1:]) for r in found.collect()) == sorted(expected)


@needs_tokenizer
def test_counts_and_packing_agree_with_the_tokenizer(spark, docs, nothing):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    ids = {k: whole.encode(t or "", add_special_tokens=False).ids for k, t in ROWS}
    counts = by_id(tokens.token_prefixes(docs, TOKENIZER))
    assert {k: r.n_tokens for k, r in counts.items()} == {k: len(v) for k, v in ids.items()}
    half = " ".join(BASE[:100])
    assert counts[1].word_tokens[99] == len(whole.encode(half, add_special_tokens=False).ids)
    pieces = packing.pack_documents(docs, TOKENIZER, end_id=2, length=512, with_ids=True).collect()
    back, filled = {k: [] for k, _ in ROWS}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(back[p.doc_id])
        back[p.doc_id] += p.token_ids
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert back == {k: [*v, 2] for k, v in ids.items()}
    for parts in filled.values():
        size = sum(n for _, n in parts)
        assert size <= 512 and size & (size - 1) == 0
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:k]) for k in range(len(parts))]
    assert packing.pack_documents(nothing, TOKENIZER, end_id=2).count() == 0


def test_least_squares_finds_a_non_negative_solution():
    table = packing.combinations(8)
    repeats = np.zeros(table.shape[1])
    repeats[[1, 4]] = 10, 3
    found = packing.non_negative_least_squares(table, table @ repeats)
    assert (found >= 0).all() and np.allclose(table @ found, table @ repeats)


def test_scores_are_probabilities_and_base_is_exact(spark, docs, nothing):
    found = by_id(lm_score.text_scores(docs, F.col("doc_id") != 4))
    texts = {k: (t or "").lower().split() + [""] for k, t in ROWS}
    train = [w for k, t in texts.items() if k != 4 for w in t]
    known = set(train)
    for k, words in texts.items():
        base = sum(np.log10((train.count(w) + 0.1) / (len(train) + 0.1 * (len(set(train)) + 1))) for w in set(words)
                   for _ in range(words.count(w))) if len(words) < 1000 else found[k].base_score
        assert found[k].n_tokens == len(words) and found[k].score < 0
        assert found[k].n_known == sum(w in known for w in words)
        size = len((dict(ROWS)[k] or "").encode())
        assert found[k].bits_per_byte == (pytest.approx(-found[k].score / np.log10(2) / size) if size else None)
        assert abs(found[k].base_score - base) < 1e-6 * abs(base)
    untrained = by_id(lm_score.text_scores(docs, F.lit(False)))
    assert len(untrained) == len(ROWS)
    assert lm_score.text_scores(nothing, F.lit(True)).count() == 0


def test_toxic_words_are_learned_and_hold_for_new_texts(spark, docs):
    random = np.random.default_rng(3)

    def text(toxic: int) -> str:
        words = sentence(int(random.integers(1 << 30)), 40)
        if toxic:
            words[int(random.integers(40))] = "grumblefoo" + random.choice(["s", "ing", "ed", "ish"])
        return " ".join(words)

    labels = np.arange(600) % 2
    net = toxicity.train(pa.array([text(k) for k in labels[:400]]), labels[:400])
    assert ((net.score(pa.array([text(k) for k in labels[400:]])) >= 0.3) == labels[400:]).mean() > 0.95
    kept = toxicity.drop_toxic(docs, net, {"en": 1.1}, default=0.0)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 4, 6, 8, 10, 12}
    alike = toxicity.fit(docs, docs.select("doc_id", F.lit(None).cast("int").alias("toxic")))
    assert {round(r.score, 6) for r in toxicity.toxicity_scores(docs, alike).collect()} == {0.0}


def test_conversations_come_back_from_their_format(spark):
    turns = [(1, 1, "assistant", r"a <|end|> <\|end|> [INST] </s>"), (1, 0, "user", "é\n<|turn|>x<|text|>"), (1, 2, None, None),
             (2, 0, "assistant", ""), (2, 0, "assistant", "b"), (2, 0, "assistant", "b")]
    found = {r.conv_id: r for r in chat.format_conversations(
        spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
        .withColumn("formatted", F.lit(0))).collect()}
    assert chat.read_turns(found[1].formatted) == [(turns[1][2], turns[1][3]), (turns[0][2], turns[0][3]), ("", "")]
    assert chat.read_turns(found[2].formatted) == [("assistant", ""), ("assistant", "b"), ("assistant", "b")]
    data = found[1].formatted.encode()
    assert [chat.unescape(data[s.start:s.start + s.size].decode()) for s in found[1].learned] == [turns[0][3]]


def test_rules_decide_first_and_trees_the_rest(spark):
    rules = {"org/": "allow", "bad.org/x": "block", "com/": "block"}
    urls = [None, "", "no scheme", "http://A.Bad.org/xy?q=1", "https://bad.org/y#z", "http://org", "http://notorg/"]
    urls += [f"http://h{i}.{('com', 'org', 'net')[i % 3]}/p/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumn("rule", F.lit("z"))
    found = by_id(url_filter.judge_urls(pages, rules))
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(7)] == [
        ("", "", None)] * 3 + [("a.bad.org", "/xy", "bad.org/x"), ("bad.org", "/y", "org/"), ("org", "", None), ("notorg", "/", None)]
    assert found[3].verdict == "block" and {r.verdict for r in found.values()} == {"allow", "block"}
    assert {r.verdict for r in url_filter.judge_urls(pages.limit(3), rules).collect()} == {"allow"}


def test_files_inherit_the_nearest_licence(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", "code"), (3, "a/b/COPYING", licenses.TEMPLATES["GPL-3.0"]),
             (4, "a/y.py", "# Licensed under CC BY-NC 4.0.\ncode"), (5, "z.py", None), (6, None, "code"), (7, "a/d/e.py", "")]
    found = {r.doc_id: (r.licence, r.inherited_from) for r in licenses.scan_licences(
        spark.createDataFrame(files, "doc_id bigint, path string, text string").withColumn("licence", F.lit(1))).collect()}
    assert found == {1: ("MIT", None), 2: ("GPL-3.0", "a/b"), 3: ("GPL-3.0", None), 4: ("CC-BY-NC-4.0", None),
                     5: (None, None), 6: (None, None), 7: ("MIT", "a")}


def test_whole_texts_headers_and_tags_state_a_licence(spark):
    full = dict(licenses.full_texts())
    holder = "Copyright (c) 2020 Some Person\n"  # made up for the test
    commented = "".join(f"# {line}\n" for line in (holder + full["BSD-2-Clause"]).split("\n"))
    wrapped = ("// Copyright 2009 The Authors. All rights reserved.\n// Use of this source code is governed by a BSD-style\n"
               "// license that can be found in the LICENSE file.\n\npackage main\n")
    files = [(1, "a/LICENSE", holder + full["MIT"].removeprefix("MIT License")), (2, "a/x.py", "code"),
             (3, "b/COPYING", full["GPL-3.0"]), (4, "c.py", commented + "code"), (5, "d.go", wrapped),
             (6, "e.c", "/* SPDX-License-Identifier: MIT OR Apache-2.0 */"), (7, "f", "MIT License"), (8, "g", "Apache License"),
             (9, "h", "GNU GENERAL PUBLIC LICENSE"), (10, "i", "The licence plate of the car was blue.")]
    found = {r.doc_id: r.licence for r in licenses.scan_licences(
        spark.createDataFrame(files, "doc_id bigint, path string, text string")).collect()}
    assert found == {1: "MIT", 2: "MIT", 3: "GPL-3.0", 4: "BSD-2-Clause", 5: "BSD-3-Clause", 6: "MIT OR Apache-2.0",
                     7: "MIT", 8: "Apache-2.0", 9: "GPL-1.0-or-later", 10: None}


def test_every_language_with_enough_labels_has_a_threshold(spark):
    """A rare language among many documents of a common one."""
    rows = spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"),
                                      F.when(F.col("id") % 100 == 0, "xx").otherwise("en").alias("lang"))
    net = toxicity.train(pa.array(["a", "b", "c"]), np.array([1, 1, 1]))
    net.bias = float(np.log(0.7 / 0.3))
    found = toxicity.language_thresholds(net, rows, rows.select("doc_id", F.lit(0).alias("toxic")))
    assert set(found) == {"en", "xx"} and all(abs(t - 0.7) < 1e-3 for t in found.values())


def test_suffixes_are_counted_over_all_labelled_urls(spark):
    urls = [f"https://a{k % 40}.org/{'bad' if k % 2 else 'good'}/{k}" for k in range(400)] + ["https://a1.org/bad/1"] * 500
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = {"org/bad": "block", "org/good": "allow"}
    judged = url_filter.with_host_and_path(pages).withColumn("rule", url_filter.matching_rule(rules))
    model = url_filter.train(judged, rules, sample=50)
    assert model.share == 0.5 and model.suffixes[2].count() == 40


def test_long_conversations_come_in_pieces_and_turns_without_one_stay_apart(spark):
    turns = [(c, k, ("user", "assistant")[k % 2], f"made up {c} {k}") for c in (1, 2) for k in range(50)]
    rows = spark.createDataFrame([*turns, (None, 0, "user", "x"), (None, 0, "user", "x"), (None, 1, "assistant", "y")],
                                 "conv_id bigint, turn bigint, role string, text string")
    whole, cut = chat.format_conversations(rows), chat.format_conversations(rows, piece_bytes=200)
    assert whole.count() == 5 and max(len(r.formatted) for r in cut.collect()) <= 200
    for c in (1, 2):
        pieces = sorted((r for r in cut.collect() if r.conv_id == c), key=lambda r: r.place)
        assert "".join(r.formatted for r in pieces) == whole.where(F.col("conv_id") == c).first().formatted
    digests = sorted(map(tuple, chat.conversation_digests(cut).collect()), key=str)
    assert digests == sorted(map(tuple, chat.conversation_digests(whole).collect()), key=str) and len(digests) == 5


def test_dropping_near_duplicates_keeps_one_row_per_id_and_all_without(spark):
    rows = [(1, " ".join(BASE)), (1, " ".join(BASE)), (2, " ".join(BASE)), (None, "alone"), (None, "other")]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "alone"), (0, "other"), (1, " ".join(BASE))]
