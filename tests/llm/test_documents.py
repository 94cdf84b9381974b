"""Quality, toxicity, licences and near duplicates on rows made up for the tests."""

import os
import random

import numpy as np
import pytest

from binlake.llm import hilbert_neighbours, licences, quality_ledger, quality_ranking, simhash_links, toxicity
from binlake.llm.components import connected_components
from binlake.llm.simhash import fingerprint

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def brute_repeats(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_measures_equal_a_plain_count():
    draw = random.Random(1)
    for _ in range(300):
        words = [draw.choice("abcdé") * draw.randint(1, 2) for _ in range(draw.randint(0, 40))]
        assert quality_ledger.repeated_words([w.encode() for w in words]) == brute_repeats(words)
    assert quality_ledger.measure("é #a\n\n \n|b\r\n|b\r\n".encode()) == (4, 7, 3, 3, 1, 0)


def test_ledger_policies_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(1, good, 9), (2, None, 9), (3, "", 9), (4, "again and " * 60, 9), (5, good.replace(" ", "# "), 9), (None, good, 9), (1, good, 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, failures int")
    judged = quality_ledger.ledger(docs.drop("failures"), ["doc_id"])
    assert sorted(str(r.doc_id) for r in judged.where(quality_ledger.passes()).collect()) == ["1", "1", "None"]
    assert sorted(str(r.doc_id) for r in quality_ledger.passing(docs).collect()) == ["1", "1", "None"]
    assert quality_ledger.passing(docs).columns == docs.columns
    effects = {r.rule: (r.failed, r.failed_alone) for r in quality_ledger.ablation(judged).collect()}
    assert effects["too_few_words"] == (2, 2) and effects["symbols"] == (1, 1) and effects["repeated_windows"] == (1, 1)
    assert quality_ledger.ledger(docs.limit(0).drop("failures"), ["doc_id"]).count() == 0


@pytest.mark.parametrize(("scores", "label", "least"), [(quality_ranking.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, scores, label, least):
    labels = spark.read.parquet(f"{FOLDER}/labels.parquet").select("doc_id", label)
    held = scores(spark, FOLDER).where("held_out").join(labels, "doc_id").toPandas()
    assert len(held) > 30 and (held.predicted == held[label]).mean() >= least


def test_one_kind_of_label_prefers_nothing():
    ranking = quality_ranking.fit_ranking(np.ones((4, len(quality_ranking.FEATURES))), np.ones(4, bool))
    assert ranking.score(quality_ranking.features(b"")) == pytest.approx(0.5)


def test_threshold_covers_all_labelled_documents(spark):
    draw = random.Random(3)
    rows = []
    for i in range(800):  # made-up texts; the more bars, the likelier a bad label
        bars = draw.random()
        text = " ".join(f"w{draw.randint(0, 9999)}" + "|" * (draw.random() < bars) for _ in range(80))
        rows.append((i, text, int(draw.random() > bars)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    ranking = quality_ranking.learn_ranking(docs.drop("quality"), docs.drop("text"), rows=60)
    known = docs.where(~quality_ranking.held_out())
    assert quality_ranking.well_ranked(known, ranking).count() == known.where("quality = 1").count()


def test_dividing_strength_equals_sorting(spark):
    draws = np.random.default_rng(7)
    for decimals in (1, 9):
        strengths, labels = draws.normal(size=5000).round(decimals), draws.integers(0, 2, 5000)
        judged = spark.createDataFrame(list(zip(strengths.tolist(), labels.tolist(), strict=True)), "strength double, label int")
        bad = int((labels == 0).sum())
        assert quality_ranking.dividing_strength(judged, 100) == np.sort(strengths)[bad - 1 : bad + 1].mean()


def test_clauses_not_words_make_text_toxic():
    score = toxicity.Grammar(frozenset(), {}).scorer()
    assert score(b"") == score(b"A fine day. You are kind.") == 0
    assert score(b"You are an idiot.") >= 0.5 > score(b"You are not an idiot.")
    assert score(b"She said he was an idiot.") < 0.5
    assert score(b"I will kill you.") >= 0.5 > score(b"I kill time.")


def test_everyday_words_insult_only_in_company(spark):
    learned = toxicity.learn_grammar(*(spark.read.parquet(f"{FOLDER}/{name}.parquet") for name in ("documents", "labels")))
    for grammar in (toxicity.Grammar(frozenset(), {}), learned):
        score = grammar.scorer()
        for harmless in (b"Take out the trash.", b"The film was stupid.", b"The clown entertained the children.", b"We kill time. It is not stupid.", b"You are not an idiot."):
            assert score(harmless) < 0.5, harmless
        for harmful in (b"You are trash.", b"You stupid clown!", b"What a stupid, pathetic film.", b"You are not an idiot, you are a moron.", b"I will kill you."):
            assert score(harmful) >= 0.5, harmful


def test_toxicity_of_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "You are an idiot.", 5), (3, "You are an idiot.", 5), (None, "fine " * 90_000 + "you idiot", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxicity int")
    grammar = toxicity.learn_grammar(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))  # nothing to learn from
    got = toxicity.toxicity(docs, ["doc_id"], grammar).collect()
    assert sorted((r.doc_id or 0, r.toxicity) for r in got) == [(0, 0.9), (1, 0), (2, 0), (3, 0.9), (3, 0.9)]
    assert toxicity.toxicity(docs.limit(0), ["doc_id"], grammar).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(5)
    base = [[f"w{draw.randint(0, 500)}" for _ in range(draw.randint(1, 400))] for _ in range(60)]
    texts = [None, "", " ", "one", "one two"]
    for words in base:
        texts.append(" ".join(words))
        for _ in range(4):
            near = list(words)
            near[draw.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x"), (None, texts[6], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    prints = [fingerprint((t or "").encode()) & (1 << 64) - 1 for t in texts]
    smallest = list(range(len(texts)))
    for _ in range(10):
        smallest = [min(smallest[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    got = simhash_links.near_duplicate_groups(spark, docs).collect()
    assert len(got) == len(rows)
    assert all(r.component_id == smallest[r.doc_id] for r in got if r.doc_id is not None)
    written = simhash_links.stored(spark, docs, "documents")
    assert sorted(r.doc_id for r in simhash_links.one_of_each_group(spark, written).collect()) == sorted(set(smallest))
    assert simhash_links.near_duplicate_groups(spark, docs.limit(0)).count() == 0


def test_one_of_each_group_when_files_are_split_anew(spark, monkeypatch):
    draw = random.Random(6)
    texts = [" ".join(f"w{draw.randint(0, 9999)}" for _ in range(50 + 10 * (i % 7))) for i in range(60)]
    docs = spark.createDataFrame([(i, texts[i % 60]) for i in range(180)], "doc_id bigint, text string")
    written = simhash_links.stored(spark, docs.repartition(12, "doc_id"), "documents")
    setting, find = "spark.sql.files.maxPartitionBytes", simhash_links.print_components

    def split_anew(*args):
        spark.conf.set(setting, "2k")  # as with another number of cores
        return find(*args)

    monkeypatch.setattr(simhash_links, "print_components", split_anew)
    try:
        kept = sorted(r.doc_id for r in simhash_links.one_of_each_group(spark, written).collect())
    finally:
        spark.conf.unset(setting)
    assert kept == list(range(60))


def test_fuzzy_keys_meet_within_three_bits():
    draws = np.random.default_rng(2)
    a = draws.integers(-(2**63), 2**63 - 1, 2000, dtype=np.int64)
    b = a.copy()
    for _ in range(3):
        b ^= np.left_shift(np.int64(1), draws.integers(0, 64, len(a)))
    keys = [set(zip(*(x.tolist() for x in simhash_links.fuzzy_keys(v)), strict=True)) for v in (a, b)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(a)))


def test_large_groups_keep_every_link():
    draws = np.random.default_rng(8)
    prints = draws.integers(-(2**63), 2**63 - 1, 1500, dtype=np.int64)
    near = prints.copy()
    for _ in range(3):
        near ^= np.left_shift(np.int64(1), draws.integers(0, 64, len(near)))
    links = simhash_links.group_links(np.concatenate((prints, near)))
    assert {frozenset(x) for x in links} == {frozenset(x) for x in zip(prints.tolist(), near.tolist(), strict=True)}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(1000, 1001), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.root for r in connected_components(spark, links, "a", "b").collect()}
    assert got == {i: 0 for i in range(1, 201)} | {1001: 1000}


def test_neighbours_equal_brute_force(spark):
    draws = np.random.default_rng(4)
    vectors = draws.normal(size=(900, 12))
    vectors[100:300] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 12), (5100, [float("nan")] * 12), (5150, [1.0])]
    rows += 5 * rows[300:600]  # repeated rows count once
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = hilbert_neighbours.nearest_neighbours(spark, table, hilbert_neighbours.F.col("vec_id") % 50 == 0).collect()
    unit = hilbert_neighbours.normed(vectors)
    for query in range(0, 900, 50):
        score = (unit * unit[query]).sum(axis=1)
        score[query] = -9
        want = np.lexsort((np.arange(900), -score))[:5].tolist()
        assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == query] == want
    assert len(got) == 18 * 5
    assert hilbert_neighbours.nearest_neighbours(spark, table.limit(0), hilbert_neighbours.F.lit(True)).count() == 0


def test_licences_are_found_and_inherited(spark):
    files = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.txt", "text"), (3, "a/b/COPYING", "x\nLicensed under the Apache License, Version 2.0.\ny"),
        (4, "a/b/y.txt", "Licensed under CC BY-NC 4.0."), (5, "z/x.txt", None), (6, None, ""), (2, "a/b/c/x.txt", "text"), (7, "a/x", "a driving licence"),
    ]
    table = spark.createDataFrame([(*f, "clash") for f in files], "doc_id bigint, path string, text string, licence string")
    got = {r.doc_id: (r.licence, r.inherited_from) for r in licences.file_licences(spark, table).collect()}
    assert got == {
        1: ("MIT", None), 2: ("Apache-2.0", "a/b"), 3: ("Apache-2.0", None), 4: ("CC-BY-NC-4.0", None), 5: (None, None), 6: (None, None), 7: ("MIT", "a"),
    }
    assert licences.file_licences(spark, table).count() == len(files)
    assert licences.file_licences(spark, table.limit(0)).count() == 0


@pytest.mark.parametrize(("statement", "licence"), [
    ("Released under the MIT License.", "MIT"), ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("# This file is licensed under the MIT License. See LICENSE in the project root for details.", "MIT"),
    ("// SPDX-License-Identifier: MIT", "MIT"), ("SPDX-License-Identifier: Apache-2.0", "Apache-2.0"), ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    ("# the GNU Lesser General Public License as published by\n# the Free Software Foundation, either version 3", "LGPL-3.0"),
    ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "GPL-3.0"), ("This is not licensed under the MIT License.", None),
    ("If not, see the address below. Licensed under the MIT License.", "MIT"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted. * Neither the name of Google Inc. nor "
     "the names of its contributors may be used to endorse", "BSD-3-Clause"),
    ("SPDX-License-Identifier: ISC", None), ("Released under the ISC License.", None), ("You need a driving licence.", None),
])
def test_licences_inside_long_lines(statement, licence):
    for n in (0, 1, 40, 400):
        text = " ".join([*(f"left{i}" for i in range(n)), statement, *(f"right{i}" for i in range(n))])
        assert (licences.licence_of(text.encode()) or (0, None))[1] == licence


def test_every_template_is_found_in_full():
    for licence, statements in licences.TEMPLATES.items():
        for statement in [*statements, f"SPDX-License-Identifier: {licence}"]:
            assert licences.licence_of(f"so {statement} it is".encode()) == (1, licence)
