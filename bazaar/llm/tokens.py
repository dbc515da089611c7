"""Token ids of texts, the same as the tokenizers library gives, at a fraction of its cost.

Both kinds of vocabulary are read from the library's own files. Byte-level ones
encode whole texts. Those with word ends never join characters across white
space, so a text's ids are its words' ids in a row.
"""

from __future__ import annotations

import json
import os
import re
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from bazaar.llm.text import held

END = 2  # the id that closes every document
CACHED_WORDS = 50_000  # unusual words kept in each worker

_END_BYTES = struct.pack("<I", END)
# How byte-level vocabularies write bytes: printable ones as themselves, the others numbered from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _PRINTABLE} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
# The split of byte-level vocabularies: English endings, then runs of letters, digits and other characters with the space before them.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _ranks(vocabulary: dict[str, int], word_end: str, mark: bytes) -> dict[bytes, int]:
    """Ids by the bytes they stand for; ids rise in the order of merges. ``mark`` stands for a word's end."""
    out = {}
    for token, number in vocabulary.items():
        ends = bool(word_end) and token.endswith(word_end)
        out[bytes(_BYTES[c] for c in (token[: -len(word_end)] if ends else token)) + (mark if ends else b"")] = number
    return out


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ByteEncoder:
    """Encodes texts with a byte-level vocabulary as little-endian 32-bit ids, each closed by ``END``."""

    def __init__(self, content: str):
        described = json.loads(content)
        special = {t["content"]: t["id"] for t in described["added_tokens"] if t["special"]}
        self.encoding = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=_ranks(described["model"]["vocab"], "", b""), special_tokens=special)

    def _encode(self, text: str) -> list[int]:
        if any(name in text for name in self.encoding.special_tokens_set):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)

    def __call__(self, column: pa.Array) -> list[bytes]:
        return [_packed(self._encode(t)) + _END_BYTES for t in pc.fill_null(column, "").to_pylist()]


class WordEncoder:
    """Encodes texts with a vocabulary of lower-case words and word ends, likewise.

    Plain words, which every step before the merges leaves whole, go to the
    merges at once, each with a zero byte as its end. The others are encoded by
    the tokenizers library one by one and kept for the next time.
    """

    # Separators that Python counts as white space and the tokenizers as characters.
    _separators = re.compile("[\x1c-\x1f]")
    # A word other than Latin letters with at most one mark after them.
    _odd = re.compile("(?<!\\S)(?![A-Za-zÀ-ÖØ-öø-ÿ]++[.,!?;:]?(?!\\S))\\S++")

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        model = json.loads(content)["model"]
        ranks = _ranks(model["vocab"], model["end_of_word_suffix"], b"\0")
        self.pieces = tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        text = text.lower()
        for mark in ".,!?;:":
            if mark in text:
                text = text.replace(mark, f" {mark}")
        words = text.split()
        return _packed(self.pieces.encode_ordinary("\0".join(words) + "\0")) if words else b""

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = []
        for at in range(0, len(texts), 10_000):
            found += self.tokenizer.encode_batch_fast(texts[at : at + 10_000], add_special_tokens=False)
        return [_packed(e.ids) for e in found]

    def _join(self, text: str, odd: list[re.Match]) -> bytes:
        parts, at = [], 0
        for word in odd:
            parts += [self._plain(text[at : word.start()]), self.known[word[0]]]
            at = word.end()
        return b"".join([*parts, self._plain(text[at:]), _END_BYTES])

    def __call__(self, column: pa.Array) -> list[bytes]:
        texts = pc.fill_null(column, "").to_pylist()
        odd = [None if self._separators.search(t) else list(self._odd.finditer(t)) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list({word[0] for words in odd if words for word in words} - self.known.keys())
        self.known.update(zip(new, self._encode(new), strict=True))
        whole = iter(self._encode([t for t, words in zip(texts, odd, strict=True) if words is None]))
        return [next(whole) + _END_BYTES if words is None else self._join(t, words) for t, words in zip(texts, odd, strict=True)]


def text_encoder(content: str) -> ByteEncoder | WordEncoder:
    """The worker's encoder for a tokenizer file, with the words it has met."""
    kind = WordEncoder if '"end_of_word_suffix": "' in content or '"end_of_word_suffix":"' in content else ByteEncoder
    return held(("encoder", hash(content)), lambda: kind(content))


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file of a few megabytes; a bare name lies in the folder that TOKENIZER_DIR names."""
    if "/" not in path:
        return Path(os.environ["TOKENIZER_DIR"], path).read_text()
    return spark.read.text(path, wholetext=True).first()[0]
