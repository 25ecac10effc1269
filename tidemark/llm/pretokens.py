"""Encodes texts word by word with a tokenizer, remembering each word's tokens.

Byte-pair merges never cross a word, so a word gives the same tokens in every
text. Remembering them saves most of the merging; the texts' words follow a
steep frequency curve. Every case where a word alone could encode differently
from the word in its text goes to the tokenizer whole.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Words remembered per Python worker. Once full, rarer words are encoded each time they occur.
MOST_WORDS = 1_000_000
# Up to here, letters, digits and their cases are the same in every Unicode version in use.
STABLE = "ɏ"


def byte_characters() -> list[str]:
    """The printable character that byte-level tokenizers use for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class _Irregular(Exception):
    """White space that does not part words one by one."""


class WordMemo(dict):
    """The value of each word, worked out once; keys are words without the space before them."""

    def __init__(self, work_out: Callable[[str], object], refuse: Callable[[str], bool] = lambda word: False) -> None:
        super().__init__()
        self.work_out, self.refuse = work_out, refuse

    def __missing__(self, word: str):
        if self.refuse(word):
            raise _Irregular
        value = self.work_out(word)
        if len(self) < MOST_WORDS:
            self[word] = value
        return value


class Merger:
    """Byte-pair merging of single pre-tokens with a tokenizer's own model."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.model, self.as_characters = tokenizer.model, dict(enumerate(byte_characters()))

    def merge(self, part: str) -> list[int]:
        """The token ids of one pre-token without control characters."""
        if part.isascii():
            characters = part.replace(" ", self.as_characters[0x20])
        else:
            characters = part.encode().decode("latin-1").translate(self.as_characters)
        return [t.id for t in self.model.tokenize(characters)]


# Marks that end a word and always part from its letters.
MARKS = "!$%&*,.:;?#"
_WORD_START = re.compile(r" (?=\S)")


class TextEncoder:
    """Token ids of whole texts, as little-endian unsigned integers of ``dtype``.

    The ids are those of ``encode(text, add_special_tokens=False)``. Word memory
    serves byte-level tokenizers without a normalizer; others encode each text whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        setup = json.loads(tokenizer_json)
        split = setup["pre_tokenizer"] or {}
        self.by_word = (setup["normalizer"] is None and split.get("type") == "ByteLevel"
                        and split["use_regex"] and not split["add_prefix_space"])
        added = [t["content"] for t in setup["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, added))) if added else None
        self.merger = Merger(self.tokenizer)
        self.tails = WordMemo(self.whole)
        self.words = WordMemo(self._word, refuse=lambda word: not word or word[0].isspace())

    def _pack(self, ids: Sequence[int]) -> bytes:
        return array("H" if self.dtype.itemsize == 2 else "I", ids).tobytes()

    def whole(self, text: str) -> bytes:
        """Encodes a text without word memory."""
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        stem = word.rstrip(MARKS)
        if not stem.isalpha() or not stem.isascii() and max(stem) > STABLE:
            return self.whole(" " + word)
        if len(stem) < len(word):
            return self.words[stem] + self.tails[word[len(stem):]]
        return self._pack(self.merger.merge(" " + stem))

    def encode(self, text: str) -> bytes:
        if not self.by_word or self.special and self.special.search(text):
            return self.whole(text)
        try:
            first, *rest = text.split(" ")
            return self.whole(first) + b"".join(map(self.words.__getitem__, rest))
        except _Irregular:
            # Only the last space of a run belongs to the next word.
            first, *rest = _WORD_START.split(text)
            return self.whole(first) + b"".join(map(self.words.__getitem__, rest))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per Python worker, so later tasks find the words of earlier ones."""
    return TextEncoder(tokenizer_json)
