"""Token ids of whole texts, by a tokenizer of the ``tokenizers`` library.

``TextEncoder`` gives exactly the ids of ``Tokenizer.encode``.  For byte-level BPE it cuts each
text before its spaces, and encodes each distinct word once per Python worker, which is several
times faster on running text.  A text with white space that a token may hold together with a
following space stays whole.  Other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
import os
import sys
from array import array
from collections.abc import Iterator
from itertools import pairwise

import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tablewright.llm.kept import keep

# Memory that a Python worker keeps for words it has encoded, and what an entry takes besides its text.
CACHED_BYTES = 96 << 20
ENTRY_BYTES = 200
# So many characters are encoded at once, so that the words of one batch stay few.
CHARACTERS_AT_ONCE = 2 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file's bytes, so that executors need no copy of the file."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


# How byte-level BPE vocabularies cut a text into pieces before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SPLIT = regex.compile(SPLIT_PATTERN)


def _ids(values) -> bytes:
    return array("I", values).tobytes()


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies: the byte's own
    Latin-1 letter where that is visible, else the next letter from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTable:
    """Ids by word, forgotten altogether once they take more than CACHED_BYTES."""

    def __init__(self) -> None:
        self.ids: dict[str, bytes] = {}  # a plain dict, which sets compare with at once
        self.held = 0

    def add(self, word: str, ids: bytes) -> None:
        self.held += len(word) + len(ids) + ENTRY_BYTES
        self.ids[word] = ids

    def tidy(self) -> None:
        """To be called between texts, when no word is awaited."""
        if self.held > CACHED_BYTES:
            self.ids.clear()
            self.held = 0


def in_portions(texts: list[str]) -> Iterator[list[str]]:
    """The texts in lists of about CHARACTERS_AT_ONCE; a longer text is alone."""
    some, size = [], 0
    for text in texts:
        if some and size + len(text) > CHARACTERS_AT_ONCE:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text)
    if some:
        yield some


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, tokenizer_json: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode("utf-8"))
        self.tokenizer.encode_special_tokens = True
        spec = json.loads(tokenizer_json)
        cut = spec.get("pre_tokenizer") or {}
        self.by_word = (
            spec["model"]["type"] == "BPE"
            and not spec.get("normalizer")
            and cut.get("type") == "ByteLevel"
            and cut.get("use_regex", True)
            and not cut.get("add_prefix_space", True)
        )
        self.letters = _byte_letters()
        self.spanned = self._spanned(spec["model"]["vocab"]) if self.by_word else []
        self.words, self.pieces = WordTable(), WordTable()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as bytes."""
        return [ids for some in in_portions(texts) for ids in self._encode(some)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
            return [_ids(e.ids) for e in found]
        self.words.tidy()
        self.pieces.tidy()
        cut = [self._words(text) for text in texts]
        new = set().union(*cut).difference(self.words.ids)
        joined = [w for w in new if len(w) > 1 and w[0] == " " and not w[1].isspace()]
        for word in new.difference(joined):
            self.words.add(word, b"".join(map(self._piece, SPLIT.findall(word))))
        self._learn(joined)
        return [b"".join(map(self.words.ids.__getitem__, words)) for words in cut]

    def _spanned(self, vocabulary: dict[str, int]) -> list[str]:
        """White space and a space after it, for each white space that may end before a space
        inside a token.  Other characters never share a piece with a following space."""
        space = self.letters[0x20]
        before = {a for token in vocabulary if space in token[1:] for a, b in pairwise(token) if b == space}
        white = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()]
        return [f"{c} " for c in white if self.letters[c.encode("utf-8")[-1]] in before]

    def _words(self, text: str) -> list[str]:
        """The text cut before each space; whole where a token could span such a cut."""
        if "\0" in text or any(s in text for s in self.spanned):
            return [text]
        return text.replace(" ", "\0 ").split("\0")

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.ids.get(piece)
        if ids is None:
            mapped = piece.encode("utf-8").decode("latin-1").translate(self.letters)
            found = self.tokenizer.model.tokenize(mapped)
            ids = array("I", [t.id for t in found]).tobytes()
            self.pieces.add(piece, ids)
        return ids

    def _learn(self, words: list[str]) -> None:
        """Encode new words that begin with one space, all cut into pieces in one call."""
        pieces = iter(SPLIT.findall("".join(words)))
        for word in words:
            left = len(word)
            ids = []
            while left:
                piece = next(pieces)
                left -= len(piece)
                ids.append(self._piece(piece))
            self.words.add(word, b"".join(ids))


def text_encoder(tokenizer_json: Broadcast) -> TextEncoder:
    """This worker's encoder for a broadcast tokenizer file; its words stay between tasks."""
    return keep(("encoder", tokenizer_json.value), lambda: TextEncoder(tokenizer_json.value))
