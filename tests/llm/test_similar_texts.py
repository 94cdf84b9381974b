"""Similar texts by minimum hashes against all pairs, on rows made up for the tests."""

import random

import pytest

from binlake.llm import minhash_links
from binlake.llm.minhash_links import similar_texts


def plain_components(rows, words):
    """(number of shingles, smallest id reached) for each row, from every pair of texts."""
    sets = []
    for _, text in rows:
        found = "".join(c.lower() if c.isascii() else c for c in text or "").split() if text else []
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    least = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for x, a in enumerate(sets):
            for y, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and least[y] < least[x]:
                    least[x], changed = least[y], True
    return [(i, len(s), low) for (i, _), s, low in zip(rows, sets, least, strict=True)]


def made_up_texts():
    draw = random.Random(4)
    passage = [f"shared{k}" for k in range(40)]
    texts = [None, "", " \n", "one", "One", "one two", "one two three four", "ONE two three four", "é É", "É É", "wörd " * 9]
    for size in (6, 30, 120, 120):
        base = [f"w{draw.randint(0, 900)}" for _ in range(size)] + passage * (size == 120)
        for errors in (0, 0, 1, 1, 2, 3, 3, 5, 8):
            near = list(base)
            for _ in range(errors):
                near[draw.randrange(len(near))] = f"x{draw.randint(0, 9)}"
            texts.append(" ".join(near))
    texts += ["long " + " ".join(f"v{k % 7919}" for k in range(30_000)), "other " + " ".join(f"v{k % 7919}" for k in range(30_000))]
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize("group_texts", [1000, 4])
def test_components_equal_all_pairs(spark, monkeypatch, group_texts):
    monkeypatch.setattr(minhash_links, "GROUP_TEXTS", group_texts)
    rows = list(enumerate(made_up_texts(), 10))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, component_id string, n_shingles int")
    for words in (4, 5):
        got = sorted(tuple(r) for r in similar_texts(spark, docs, shingle_words=words).collect())
        assert got == plain_components(rows, words)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(7, text), (7, text), (None, text), (7, "quite another text, under an id met before"), (None, "alone"), (None, None), (3, "")]
    docs = spark.createDataFrame(rows, "key bigint, body string")
    got = [tuple(r) for r in similar_texts(spark, docs, "key", "body").collect()]
    assert sorted(got, key=str) == sorted([(7, 26, 7), (7, 26, 7), (None, 26, 7), (7, 4, 7), (None, 1, None), (None, 0, None), (3, 0, 3)], key=str)
    assert similar_texts(spark, docs.limit(0), "key", "body").count() == 0


def test_signatures_within_the_distance_share_a_key():
    draw = random.Random(8)
    for _ in range(500):
        one = [draw.randrange(1 << 16) for _ in range(32)]
        other = list(one)
        for k in draw.sample(range(32), 15):
            other[k] ^= 1 + draw.randrange(65535)
        assert set(minhash_links.chunk_keys(one)) & set(minhash_links.chunk_keys(other))
