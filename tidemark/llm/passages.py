"""Describes passages of a text by numbers that tell prose from clutter.

A passage is a run of consecutive words. Its features are the shares of
character classes and a few figures on its words: length, capitals, marks and
how often words repeat. Everything is counted with numpy over many texts at once.
"""

from __future__ import annotations

import numpy as np

PASSAGE_WORDS = 64
_SYMBOLS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
# 0 white space, 1 lower case, 2 capitals, 3 digits, 4 other control, 5 and 6 bytes of other scripts, then each symbol.
_CLASS = np.full(256, 4, np.int64)
_CLASS[[0x20, *range(9, 14)]] = 0
_CLASS[ord("a"):ord("z") + 1] = 1
_CLASS[ord("A"):ord("Z") + 1] = 2
_CLASS[ord("0"):ord("9") + 1] = 3
_CLASS[0x80:0xC0] = 5
_CLASS[0xC0:] = 6
_CLASS[list(_SYMBOLS)] = np.arange(7, 7 + len(_SYMBOLS))
_CLASSES = 7 + len(_SYMBOLS)
_BACK = (1, 2, 3)  # a word is compared with the one so many places before
FEATURES = _CLASSES + 6 + len(_BACK)
_rng = np.random.default_rng(0)
_BYTE, _PLACE = (_rng.integers(1, 1 << 63, n, dtype=np.uint64) | np.uint64(1) for n in (256, 64))


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(features, text)``: one row per passage and the index of its text, in order.

    A text without words is one passage of zeros.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    kind = _CLASS[data]
    inside = kind > 0
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    text = np.searchsorted(text_ends, starts, side="right")
    per_text = np.bincount(text, minlength=len(texts))
    first_word = np.cumsum(per_text) - per_text
    passages = np.maximum(-(-per_text // PASSAGE_WORDS), 1)
    first_passage = np.cumsum(passages) - passages
    owner, total = np.repeat(np.arange(len(texts)), passages), int(passages.sum())
    features = np.zeros((total, FEATURES), np.float32)
    if not len(starts):
        return features, owner

    place = np.arange(len(starts)) - first_word[text]
    passage = first_passage[text] + place // PASSAGE_WORDS
    lengths = ends - starts
    words = np.maximum(np.bincount(passage, minlength=total), 1)
    word_of = np.repeat(np.arange(len(starts)), lengths)
    at = np.flatnonzero(inside)
    letters = np.maximum(np.bincount(passage, lengths, total), 1)
    cells = np.bincount(passage[word_of] * _CLASSES + kind[at], minlength=total * _CLASSES)
    features[:, :_CLASSES] = cells.reshape(total, _CLASSES) / letters[:, None]

    def share(marks: np.ndarray) -> np.ndarray:
        return np.bincount(passage, marks, total) / words

    hashes = np.add.reduceat(_BYTE[data[at]] * _PLACE[at - starts[word_of] & 63], np.cumsum(lengths) - lengths)
    ending = kind[ends - 1]
    figures = [share(lengths) / 10, share(lengths > 14), share(lengths < 3), share(kind[starts] == 2),
               share((ending > 6) | (ending == 3)), np.minimum(words / PASSAGE_WORDS, 1) * (per_text[owner] > 0)]
    for back in _BACK:
        same = np.zeros(len(starts), bool)
        same[back:] = (hashes[back:] == hashes[:-back]) & (place[back:] >= back)
        figures.append(share(same))
    features[:, _CLASSES:] = np.stack(figures, axis=1)
    return features, owner
