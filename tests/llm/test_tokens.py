"""Token operators against the tokenizer libraries, on rows made up for the tests."""

import hashlib
import os
import random
from array import array

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from binlake.llm import bounded_packing, bpe_transducer, id_matrices, token_counts
from binlake.llm.common import tokenizer_file
from binlake.session import new_work_dir

TEXTS = [
    None, "", " ", "  ", "\n", "plain words, twice.", "plain words, twice.", "  a  b\n\n c <|endoftext|>x <|endoftext|>", "a\x1cb !\x1c ",
    "x y　　z ", "don't we'll 'S 's 're", "é é ΑΣ Σ 字字 ①", "▁ ▁▁a▁b <s>", "word " * 3000, "=" * 9000, "a" * 70_000 + " end",
]


def ids_of(name, text):
    return Tokenizer.from_str(tokenizer_file(name).decode()).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(None, "no id", 0), (5, TEXTS[5], 5)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")  # a column that clashes with a result


def test_counts_equal_the_library_and_fill_the_cache(spark, docs):
    model, cache = tokenizer_file("piece_bpe_32k.model"), new_work_dir(spark, "cache")
    library = SentencePieceProcessor(model_proto=model)
    for _ in range(2):
        got = token_counts.count_tokens(spark, docs, model, cache).collect()
        assert len(got) == docs.count()
        texts = dict(enumerate(TEXTS)) | {None: "no id"}
        assert all(r.n_tokens == len(library.encode(texts[r.doc_id] or "")) for r in got)
        assert all(r.n_bytes == len((texts[r.doc_id] or "").encode()) for r in got)
        stored = token_counts.read_cache(spark, cache)
        assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in TEXTS}) + 1


def test_transducer_round_trips(docs):
    got = bpe_transducer.encode_and_decode(docs.where("doc_id is not null"), tokenizer_file("byte_bpe_50k.json")).collect()
    for r in got:
        ids = ids_of("byte_bpe_50k.json", TEXTS[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(array("I", ids).tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest()


def test_transducer_gives_the_same_ids_however_text_arrives(monkeypatch):
    monkeypatch.setattr(bpe_transducer, "OPEN_CHARS", 60)
    merges = bpe_transducer.MergeList(tokenizer_file("byte_bpe_50k.json"))
    encoder, decoder = bpe_transducer.Encoder(merges), bpe_transducer.Decoder(merges)
    library, draw = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), random.Random(3)
    parts = ["a", " ", "\n", "'", "s", "re", "!", "<|endoftext|>", "<|endo", "1", "é", "字", "　", "the", "a" * 300, " " * 70, "=" * 90, "ab" * 80]
    for _ in range(800):
        text, size = "".join(draw.choices(parts, k=draw.randint(1, 12))), draw.choice([1, 7, 50, 1000])
        ids = b"".join(encoder.feed(text[i : i + size]) for i in range(0, len(text), size)) + encoder.finish()
        assert array("I", ids).tolist() == library.encode(text, add_special_tokens=False).ids
        assert decoder.feed(ids) + decoder.finish() == text


def test_packing_is_gapless_and_complete(spark, docs):
    got = bounded_packing.pack_documents(spark, docs, tokenizer_file("word_bpe_49k.json")).toPandas()
    for i, text in enumerate(TEXTS):
        pieces = got[got.doc_id == i].drop_duplicates("piece").sort_values("piece")
        assert pieces.length.sum() == len(ids_of("word_bpe_49k.json", text)) + 1
        assert (pieces.length[:-1] == bounded_packing.SEQUENCE_TOKENS).all()
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= bounded_packing.SEQUENCE_TOKENS


def test_fullest_bin_closes_first():
    bins = bounded_packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (7, 6, 9, 4, 1)] == [(0, 0), (1, 0), (2, 0), (1, 6), (2, 9)]


def test_matrices_hold_every_id(spark, docs):
    end = 50256
    got = id_matrices.id_matrices(docs.where("doc_id is not null"), tokenizer_file("byte_bpe_50k.tiktoken"), end).collect()
    found = {}
    for r, row in zip(got, id_matrices.matrix([r.input_ids for r in got]).tolist(), strict=True):
        assert r.position_resets == r.cu_seqlens[:-1] and r.cu_seqlens[-1] == r.n_tokens
        assert set(row[r.n_tokens :]) <= {end}
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:]):
            found[doc, start] = row[a:b]
    for i, text in enumerate(TEXTS):
        ids = [x for (doc, _), part in sorted(found.items()) if doc == i for x in part]
        if "<|endoftext|>" not in (text or ""):  # plain text here, a special token to the other library
            assert ids == [*ids_of("byte_bpe_50k.json", text), end]


def test_best_fit_finds_the_tightest_row():
    assert id_matrices.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]


@pytest.mark.parametrize("run", [
    lambda s, d: bounded_packing.pack_documents(s, d, tokenizer_file("word_bpe_49k.json")),
    lambda s, d: token_counts.count_tokens(s, d, tokenizer_file("piece_bpe_32k.model"), new_work_dir(s, "cache")),
    lambda s, d: bpe_transducer.encode_and_decode(d, tokenizer_file("byte_bpe_50k.json")),
    lambda s, d: id_matrices.id_matrices(d, tokenizer_file("byte_bpe_50k.tiktoken"), 50256),
])
def test_empty_tables_give_empty_results(spark, docs, run):
    assert run(spark, docs.limit(0)).count() == 0


def test_few_sequences_stay_unfilled(spark):
    draw = random.Random(6)
    lengths = [min(2048, int(draw.expovariate(1 / 600)) + 1) for _ in range(6000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id bigint, length bigint")
    packed = bounded_packing.pack(pieces, tasks=1).toPandas()
    assert sorted(packed.length) == sorted(lengths)
    assert packed.groupby("sequence_id").length.sum().max() <= 2048
    assert packed.sequence_id.nunique() <= 1.005 * sum(lengths) / 2048
