"""Whole-text encoding with a tokenizer library through a table of text chunks.

A tokenizer that splits its input at white space gives a text the ids of its chunks, one after the other. Most chunks
repeat, so each Python worker keeps the ids of the chunks it has met and hands only new ones to the library. The table
is emptied when it reaches ``TABLE_ENTRIES`` (about 200 MB), which changes no result.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache

TABLE_ENTRIES = 1_000_000

#: The characters with the Unicode property White_Space, for use inside a character class.
SPACE = r"\t-\r \x85\xa0  -     　"
#: White space belongs to the word that follows it; only the end of a text can be white space alone.
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def lower_words(text: bytes) -> list[bytes]:
    """Chunks for tokenizers that drop white space and case: what lies between ASCII white space.

    Special tokens are found before case is dropped, so a text that may hold one keeps its case.
    """
    return text.split() if b"<|" in text else text.lower().split()


def spaced_words(text: bytes) -> list[str]:
    """Chunks for tokenizers that keep white space with the word after it."""
    return CHUNK.findall(text.decode())


class Remembered(dict):
    """A function's values by argument, computed when first asked for."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= TABLE_ENTRIES:
            self.clear()
        value = self[key] = self.function(key)
        return value


@lru_cache(maxsize=2)
def id_encoder(tokenizer_json: bytes, split: Callable[[bytes], list]) -> Callable[[bytes], bytes]:
    """A function from a UTF-8 text to its ids as little-endian unsigned 32-bit integers.

    No begin, end or other special token is added, and nothing is cut or padded.
    """
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer_json.decode())
    library.no_truncation()
    library.no_padding()

    def encode(chunk: str | bytes) -> bytes:
        plain = chunk if isinstance(chunk, str) else chunk.decode()
        return array("I", library.encode(plain, add_special_tokens=False).ids).tobytes()

    known = Remembered(encode)
    return lambda text: b"".join(map(known.__getitem__, split(text)))
