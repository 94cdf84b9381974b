"""Byte-level BPE as a streaming transducer: text in pieces of any size in, token ids out, and back.

Encoding first splits a text into words and then merges each word's bytes pair by pair in the order of the merge list.
Text that has not arrived yet can change only the last tokens of what has: a token at the right edge may still merge
with what follows, and how that merges depends on what follows it in turn. Each step of that chain needs an earlier
merge rule, so the chain ends, and ``MergeList.lookahead`` is the longest one in bytes. Tokens that end further than
that from the edge are stable and are emitted. Memory stays constant, even inside one endless word.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import regex
from pyspark.sql import DataFrame, SparkSession

from binlake.llm.common import map_texts, table, tokenizer_file
from binlake.llm.encoding import CHUNK, SPACE, Remembered

#: Characters handed to the encoder at a time, and characters without a word boundary from which a word is streamed.
FEED_CHARS = 1 << 18
OPEN_CHARS = 1 << 16
#: Characters at the edge of the arrived text that may still belong to a contraction or a special token.
EDGE_CHARS = 32
NONE = 1 << 62


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself where printable, else from U+0100."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    stands = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
    return [stands[b] for b in range(256)]


class MergeList:
    """Vocabulary and merge rules of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        vocab, rules = spec["model"]["vocab"], spec["model"]["merges"]
        characters = byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.first = [vocab[c] for c in characters]
        self.content = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items() if token not in self.special}
        self.content |= {i: token.encode() for token, i in self.special.items()}
        #: (left, right) as left << 32 | right, to (rank, merged) as rank << 32 | merged.
        self.rules: dict[int, int] = {}
        pairs = []
        for rank, rule in enumerate(rules):
            left, right = rule.split(" ") if isinstance(rule, str) else rule
            pair = vocab[left], vocab[right], vocab[left + right]
            pairs.append(pair)
            self.rules[pair[0] << 32 | pair[1]] = rank << 32 | pair[2]
        self.lookahead = self._lookahead(pairs)

    def _lookahead(self, pairs: list[tuple[int, int, int]]) -> int:
        """Bytes beyond a token's end that can decide whether it is in the final sequence.

        ``taken[t]``: bytes that decide whether a rule so far merges t with what follows it. ``formed[t]``: bytes
        beyond t that decide whether t comes about, that is, whether its right part isn't merged away before.
        """
        taken: dict[int, int] = {}
        formed: dict[int, int] = {}
        for left, right, merged in pairs:
            beyond = max(formed.get(right, 0), taken.get(right, 0))
            formed[merged] = max(formed.get(merged, 0), beyond)
            taken[left] = max(taken.get(left, 0), len(self.content[right]) + beyond)
        return max([1, *taken.values(), *formed.values()])

    def merge(self, word: bytes) -> list[int]:
        """The tokens of one word: the first rule of the list that applies goes first, leftmost."""
        ids = [self.first[b] for b in word]
        rule = self.rules.get
        ranks = [rule(a << 32 | b, NONE) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NONE:
            i = ranks.index(best)
            merged = best & 0xFFFFFFFF
            ids[i : i + 2] = [merged]
            del ranks[i]
            if i:
                ranks[i - 1] = rule(ids[i - 1] << 32 | merged, NONE)
            if i < len(ranks):
                ranks[i] = rule(merged << 32 | ids[i + 1], NONE)
        return ids

    def stable(self, word: bytes, ended: bool) -> tuple[list[int], bytes]:
        """Tokens of the start of a word that no further byte can change, and the bytes they leave over."""
        window, out = 4 * self.lookahead, []
        while len(word) > window or (ended and word):
            ids = self.merge(word[:window])
            if ended and len(word) <= window:
                return out + ids, b""
            end = 0
            for i in ids:
                if end + len(self.content[i]) > window - self.lookahead:
                    break
                end += len(self.content[i])
                out.append(i)
            word = word[end:]
        return out, word


class Encoder:
    """Encodes one text after another; ``feed`` and ``finish`` return ids as little-endian unsigned 32-bit integers.

    Special tokens inside a text are recognised. Words met before are looked up.
    """

    def __init__(self, merges: MergeList):
        self.merges = merges
        special = "|".join(map(regex.escape, merges.special)) or "(?!)"
        symbol = rf"(?:(?!{special})[^{SPACE}\p{{L}}\p{{N}}])"
        self.word = regex.compile(
            rf"(?P<special>{special})|'s|'t|'re|'ve|'m|'ll|'d| ?(?P<letters>\p{{L}}+)| ?(?P<numbers>\p{{N}}+)| ?(?P<symbols>{symbol}+)"
            rf"|(?P<blanks>[{SPACE}]+(?=$|{special}|[{SPACE}])|[{SPACE}]+)"
        )
        self.more = {
            "letters": regex.compile(r"\p{L}*"), "numbers": regex.compile(r"\p{N}*"), "symbols": regex.compile(f"{symbol}*"),
            "blanks": regex.compile(rf"[{SPACE}]*(?=$|{special}|[{SPACE}])|"),
        }
        self.last_boundary = regex.compile(rf"(?r)(?<=[^{SPACE}])(?=[{SPACE}])")
        self.known = Remembered(self._chunk)
        self._start()

    def _start(self) -> None:
        self.held = ""  # arrived, not split into words yet
        self.open = None  # the kind of word that the held text goes on with
        self.part = b""  # bytes of that word that aren't emitted yet

    def feed(self, text: str) -> bytes:
        self.held += text
        return self._push(False)

    def finish(self) -> bytes:
        out = self._push(True)
        self._start()
        return out

    def _push(self, ended: bool) -> bytes:
        out = b""
        if self.open:
            out = self._go_on(ended)
            if self.open:
                return out
        cut = len(self.held) if ended else (m.start() if (m := self.last_boundary.search(self.held)) else 0)
        out += b"".join(map(self.known.__getitem__, CHUNK.findall(self.held, 0, cut)))
        self.held = self.held[cut:]
        if len(self.held) > OPEN_CHARS:
            out += self._open_word()
        return out

    def _chunk(self, chunk: str) -> bytes:
        """A chunk that starts and ends where words do."""
        ids: list[int] = []
        for m in self.word.finditer(chunk):
            if m["special"]:
                ids.append(self.merges.special[m["special"]])
            else:
                ids += self.merges.stable(m[0].encode(), True)[0]
        return array("I", ids).tobytes()

    def _open_word(self) -> bytes:
        """Emit the words before the edge; the one that reaches the edge stays open."""
        ids: list[int] = []
        edge = len(self.held) - EDGE_CHARS
        at = 0
        while at < edge:
            m = self.word.match(self.held, at)
            if m.end() > edge:
                if m.lastgroup is None or m.lastgroup == "special" or m.end() - m.start() <= EDGE_CHARS:
                    break
                self.open, self.part, at = m.lastgroup, self.held[at:edge].encode(), edge
                break
            ids += [self.merges.special[m["special"]]] if m["special"] else self.merges.stable(m[0].encode(), True)[0]
            at = m.end()
        self.held = self.held[at:]
        return array("I", ids).tobytes()

    def _go_on(self, ended: bool) -> bytes:
        end = self.more[self.open].match(self.held).end()
        edge = len(self.held) if ended else max(0, len(self.held) - EDGE_CHARS)
        over = ended or end < edge
        end = min(end, edge)
        ids, self.part = self.merges.stable(self.part + self.held[:end].encode(), over)
        self.held = self.held[end:]
        if over:
            self.open = None
        return array("I", ids).tobytes()


class Decoder:
    """Turns ids into text as they arrive; a character split over tokens is held until its last byte."""

    def __init__(self, merges: MergeList):
        self.content = merges.content
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: bytes) -> str:
        return self.state.decode(b"".join(map(self.content.__getitem__, array("I", ids))))

    def finish(self) -> str:
        left = self.state.decode(b"", True)
        self.state.reset()
        return left


@lru_cache(maxsize=1)
def coder(tokenizer_json: bytes) -> tuple[Encoder, Decoder]:
    merges = MergeList(tokenizer_json)
    return Encoder(merges), Decoder(merges)


def encode_and_decode(docs: DataFrame, tokenizer_json: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids, and return the digests of both.

    Returns the id column, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256``. A null text counts as empty, which has no tokens. Repeated rows and rows without an id are all
    returned; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make() -> Callable[[Iterable[bytes]], Iterator[list[tuple]]]:
        encoder, decoder = coder(shared.value)

        def digests(text: str) -> tuple[int, str, str]:
            n, ids_sha, text_sha = 0, hashlib.sha256(), hashlib.sha256()
            for at in range(0, len(text) + 1, FEED_CHARS):
                ids = encoder.feed(text[at : at + FEED_CHARS])
                if at + FEED_CHARS > len(text):
                    ids += encoder.finish()
                n += len(ids) // 4
                ids_sha.update(ids)
                text_sha.update(decoder.feed(ids).encode())
            text_sha.update(decoder.finish().encode())
            return n, ids_sha.hexdigest(), text_sha.hexdigest()

        return lambda texts: ([digests(t.decode())] for t in texts)

    return map_texts(docs, [doc_id], text, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", make)


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests and decoded digests of all ``documents`` under the byte-level tokenizer."""
    return encode_and_decode(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
