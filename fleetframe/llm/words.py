"""Tokenize batches of texts into hashed, lower-cased words without creating a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

LOWER, UPPER, DIGIT, SIGN = 1, 2, 4, 8

_HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_CHARS = 1 << 16


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts in reading order, as parallel arrays with one element per word.

    ``start`` and ``end`` are code point offsets within the text indexed by ``text``. ``stems`` has one row of
    hashes per requested prefix length. ``initial`` is the class of the word's first character, and
    ``classes`` is a bitmask of all its character classes.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    stems: np.ndarray
    initial: np.ndarray
    classes: np.ndarray

    def __len__(self) -> int:
        return len(self.text)

    def bounds(self, n_texts: int) -> np.ndarray:
        """Return offsets such that the words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""
        return np.searchsorted(self.text, np.arange(n_texts + 1))

    def shifted(self, values: np.ndarray, offset: int) -> np.ndarray:
        """For each word, return the value ``offset`` words ahead in the same text, or 0 if out of range."""
        result = np.zeros_like(values)
        n = max(len(self) - abs(offset), 0)
        head = slice(0, n)
        tail = slice(len(self) - n, None)
        dst, src = (head, tail) if offset > 0 else (tail, head)
        np.copyto(result[dst], values[src], where=self.text[dst] == self.text[src])
        return result

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each n-gram. A text shorter than ``n`` words is one n-gram."""
        hashes = self.hash
        for offset in range(1, n):
            hashes = hashes * np.uint64(_HASH_BASE) + self.shifted(self.hash, offset)
        present = np.ones(len(self), bool)
        starts = np.flatnonzero(
            self.shifted(present, n - 1) | ~self.shifted(present, -1)
        )
        return starts, mix64(hashes[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(seed: int, *columns: np.ndarray) -> np.ndarray:
    """Combine several columns into one hash per row. The same values hash differently with another ``seed``."""
    result = mix64(np.array([seed + 1], np.uint64))
    for values in columns:
        result = (result + values) * np.uint64(_HASH_BASE)
    return result


def tokenize(
    texts: Sequence[str], signs: str = "drop", stems: Sequence[int] = ()
) -> TokenizedTexts:
    """Split texts on whitespace, handling non-alphanumeric characters according to ``signs``.

    ``drop`` treats them as whitespace, ``attach`` as part of a word, and ``alone`` as separate words.
    """
    chunks = list(_iter_chunks(" ".join(texts)))
    max_length = max(len(chunk) for _, chunk in chunks)
    powers = [
        np.cumprod(np.full(max_length, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    ]
    tokenized_chunks = [
        _tokenize_chunk(chunk, offset, signs, stems, *powers)
        for offset, chunk in chunks
    ]
    start, end, hashes, initial, classes = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*tokenized_chunks)
    )
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(start, text_offsets))
    )
    return TokenizedTexts(
        text_idx,
        start - text_offsets[text_idx],
        end - text_offsets[text_idx],
        hashes[0],
        hashes[1:],
        initial,
        classes,
    )


def _iter_chunks(text: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, chunk) pairs, split at spaces, so that the per-character arrays fit in the CPU cache."""
    start = 0
    while (end := text.find(" ", start + _CHUNK_CHARS)) >= 0:
        yield start, text[start:end]
        start = end
    yield start, text[start:]


def _tokenize_chunk(
    chunk: str,
    offset: int,
    signs: str,
    stems: Sequence[int],
    powers: np.ndarray,
    inverse_powers: np.ndarray,
) -> tuple[np.ndarray, ...]:
    classes, char_hashes = _classify_and_hash_chars(chunk)
    if signs == "drop":
        classes &= ~np.uint8(SIGN)
    in_word = classes != 0
    can_join = in_word & (classes != SIGN) if signs == "alone" else in_word
    continues_word = np.zeros(len(chunk) + 1, bool)
    continues_word[1:-1] = can_join[1:] & can_join[:-1]
    start = np.flatnonzero(in_word & ~continues_word[:-1])
    end = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    # Polynomial rolling hash: prefix sums give the hash of any substring with one subtraction.
    prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
    np.cumsum(char_hashes * powers[: len(chunk)], out=prefix_sums[1:])
    stops = np.stack([end, *(np.minimum(end, start + length) for length in stems)])
    hashes = mix64((prefix_sums[stops] - prefix_sums[start]) * inverse_powers[start])
    return (
        start + offset,
        end + offset,
        hashes,
        classes[start],
        np.bitwise_or.reduceat(classes, start),
    )


def _classify_and_hash_chars(chunk: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's class (0 for whitespace) and the hash of its lower-case form."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(np.intp)
    counts = np.bincount(code_points)
    classes = np.zeros(len(counts), np.uint8)
    char_hashes = np.zeros(len(counts), np.uint64)
    unique_code_points = np.flatnonzero(counts)
    characters = [chr(code_point) for code_point in unique_code_points.tolist()]
    classes[unique_code_points] = [
        _classify_char(character) for character in characters
    ]
    char_hashes[unique_code_points] = mix64(
        np.array([ord(character.lower()[0]) + 1 for character in characters], np.uint64)
    )
    return classes.take(code_points), char_hashes.take(code_points)


def _classify_char(character: str) -> int:
    if character.isspace():
        return 0
    if character.isupper():
        return UPPER
    return {"L": LOWER, "M": LOWER, "N": DIGIT}.get(
        unicodedata.category(character)[0], SIGN
    )
