"""Texts as sequences of letter codes, for models over character n-grams.

There are 64 codes, so an n-gram is a number of 6n bits and a model over all n-grams of a
length has a size that no amount of text exceeds.
"""

from __future__ import annotations

import sys

import numpy as np

BITS = 6
SPACE, DIGIT, MARK = 0, 59, 60


def _code(char: str) -> int:
    if char.isspace():
        return SPACE
    if char.isdigit():
        return DIGIT
    if not char.isalpha():
        return MARK
    return ord(char) - 96 if char < "\x80" else 27 + ord(char) % 32


#: a-z have codes 1-26, all other letters share 32 codes.
_CODES = np.fromiter((_code(chr(k).lower()[0]) for k in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)


def letter_codes(text: str) -> np.ndarray:
    """Codes of ``text`` without regard to case."""
    return _CODES[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]


def without_repeats(codes: np.ndarray, code: int) -> np.ndarray:
    """``codes`` with one ``code`` for each run of it, and one before and after all."""
    codes = np.concatenate([[code], codes, [code]]).astype(np.uint8)
    return codes[np.concatenate([[True], (codes[1:] != code) | (codes[:-1] != code)])]


def ngrams(codes: np.ndarray, length: int) -> np.ndarray:
    """The number of each run of ``length`` codes."""
    last = len(codes) - length + 1
    grams = np.zeros(max(0, last), np.int32)
    for k in range(length if last > 0 else 0):
        grams = (grams << BITS) | codes[k : k + last]
    return grams
