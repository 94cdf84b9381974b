"""Source divergence and token alignment against plain versions, on rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from binlake.llm.bpe_transducer import byte_characters
from binlake.llm.common import tokenizer_file
from binlake.llm.source_divergence import source_divergence
from binlake.llm.token_alignment import Alignment, align_tokens, encoded


def plain_divergence(rows, least_docs, top):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    found = set()
    for lang, documents in in_docs.items():
        kept = [t for t, n in documents.items() if n >= least_docs]
        sources = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return [1 + 10**9 * (count[t] + 2) // total for t in kept]

        whole = shares(sum(sources.values(), Counter()))
        mine = {s: shares(c) for s, c in sources.items()}
        for s, p in mine.items():
            far = [(-sum((x - y) ** 2 // (x + y) for x, y in zip(p, q, strict=True)), o.encode()) for o, q in mine.items() if o != s]
            marks = [(-((x - y) ** 2 // (x + y)), t.encode()) for t, x, y in zip(kept, p, whole, strict=True) if sources[s][t] and x > y]
            for part, values in (("pair", sorted(far)), ("term", sorted(marks)[:top])):
                found |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(values, 1)}
    return sorted(found)


def test_divergence_equals_plain_arithmetic(spark):
    draw = random.Random(2)
    words = [f"{a}{b}" for a in ("the", "é", "字", "Zürich", "x") for b in "abcdefghijklmnopqrstuvwxyz"]
    rows = []
    for _ in range(900):  # one source holds a third of the rows; frequent words come first
        source = draw.choice(["hot", "s1", "s2", "s3", None, ""])
        picked = [words[min(int(draw.expovariate(0.04)) + 3 * (source == "s1"), len(words) - 1)] for _ in range(draw.randint(0, 60))]
        rows.append((draw.choice([" ", "-", "1"]).join(picked), draw.choice(["en", "fr", None]), source))
    rows += [(None, "en", "silent"), ("rare words", "few", "a"), ("rare words", "few", "b"), ("", "one", "a"), ("same " * 9, "all", "a")] + [("long " * 50_000, "en", "s2")] * 2
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, n int, term int")
    for least, top in ((10, 10), (1, 3)):
        got = source_divergence(spark, docs, least_docs=least, top=top)
        assert sorted(tuple(r) for r in got.collect()) == plain_divergence(rows, least, top)
    assert source_divergence(spark, docs.limit(0)).count() == 0


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    byte_of = {c: k for k, c in enumerate(byte_characters())}

    def b_content(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    found, counts = [], Counter()
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        parts = [[bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids[0]], [b_content(i) for i in ids[1]]]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            found.append(([], [], [], ""))
            continue
        ends = [list(accumulate(map(len, p))) for p in parts]
        links, i, j = [], 0, 0
        while i < len(ids[0]):
            links.append((ids[0][i], ids[1][j]))
            x, y = ends[0][i], ends[1][j]
            i, j = i + (x <= y), j + (y <= x)
        shared = set(ends[0]) & set(ends[1])
        sides = ["".join(f"{i}{';' if e in shared else ','}" for i, e in zip(ids[k], ends[k], strict=True)).split(";")[:-1] for k in range(2)]
        counts.update(links)
        found.append((*ids, links, ";".join(f"{x}|{y}" for x, y in zip(*sides, strict=True))))
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [
        (len(x), len(y), len(groups.split(";")) if groups else 0, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for x, y, links, groups in found
    ]


def test_alignment_equals_a_plain_walk(spark):
    draw = random.Random(9)
    parts = ["a", " ", "  ", "\n", "\r\n", ";\r", "\t", "the", "tion", "'s", "é", "字字", "😀", "<|endoftext|>", "<s>", "<0x0A>", "　", "\x00", "123", "."]
    texts = [None, "", " ", "x ", " x", "▁", "a▁b", "a\r\nb;\r\n\n  c", "=" * 5000, "word " * 4000 + "z" * 9000, "same words here", "same words here"]
    texts += ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, n int, a int")
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    for frequent in (1 << 18, 20, 0):  # with few frequent pairs, the others are joined
        got = align_tokens(spark, docs, *files, frequent=frequent)[0].orderBy("doc_id").collect()
        assert [tuple(r)[1:] for r in got] == plain_alignment(texts)
    assert align_tokens(spark, docs.limit(0), *files)[0].count() == 0
    without_id = docs.selectExpr("cast(null as string) doc_id", "text").limit(20)
    assert align_tokens(spark, without_id, *files)[0].count() == 20


def test_ids_are_kept_as_two_bytes_each(spark):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "some plain words"), (2, ""), (3, None)], "id bigint, text string")
    for r in encoded(docs, files).collect():
        assert (len(r.a), len(r.b)) == (2 * r.n_a, 2 * r.n_b)


def test_short_texts_load_no_second_tokenizer():
    both = Alignment(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert both.document(b"some plain words")[0] > 0
    assert "slow" not in vars(both)
