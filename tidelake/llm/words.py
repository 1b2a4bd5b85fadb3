"""Hashes of words and of runs of words, computed for whole batches of texts at once.

A word is a run of ASCII letters, digits and any characters beyond ASCII, in
lower case; Chinese characters and kana each begin a word of their own.  Equal
words have equal 64-bit hashes in every process, so hashes can be stored,
shuffled and joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes of text hashed at once; working memory is about 60 times as much.
BLOCK = 1 << 20

_U = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole result (the splitmix64 finalizer)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return mixed(np.arange(1, n + 1, dtype=_U) * _U(0x9E3779B97F4A7C15) + _U(seed)) | _U(1)


_BYTE_VALUES = constants(256, 1)
_PLACES = constants(1 << 12, 2)  # by a byte's place in its word; longer words use them again
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_BEGINS_WORD = np.array([0xE3 <= b <= 0xE9 for b in range(256)])


def _hash_block(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and first byte of each word."""
    array = np.frombuffer(data, np.uint8)
    inside = _IN_WORD[array]
    begins = inside & _BEGINS_WORD[array]
    begins[:1] |= inside[:1]
    begins[1:] |= inside[1:] & ~inside[:-1]
    letters, firsts = array[inside], np.flatnonzero(begins[inside])
    if not len(firsts):
        return np.empty(0, _U), np.empty(0, np.int64)
    lengths = np.diff(firsts, append=len(letters))
    places = np.arange(len(letters)) - np.repeat(firsts, lengths)
    values = _BYTE_VALUES[letters] * _PLACES[places & (len(_PLACES) - 1)]
    return mixed(np.add.reduceat(values, firsts)), np.flatnonzero(begins)


def _hash_long(data: bytes) -> np.ndarray:
    """The word hashes of a text of any length, block by block; blocks end where a word does."""
    parts, at = [], 0
    while at < len(data):
        end = at + BLOCK
        while end < len(data) and _IN_WORD[data[end]]:
            end += 1
        parts.append(_hash_block(data[at:end])[0])
        at = end
    return np.concatenate(parts)


def _hash_group(group: list[bytes]) -> Iterator[np.ndarray]:
    hashes, firsts = _hash_block(b"\n".join(group))
    ends = np.cumsum([len(x) + 1 for x in group])
    yield from np.split(hashes, np.searchsorted(firsts, ends[:-1]))


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The hashes of each text's words, in order; a null text has none."""
    group, size = [], 0
    for text in texts:
        data = (text or "").lower().encode("utf-8", "replace")
        if group and size + len(data) > BLOCK:
            yield from _hash_group(group)
            group, size = [], 0
        if len(data) > BLOCK:
            yield _hash_long(data)
        else:
            group.append(data)
            size += len(data) + 1
    if group:
        yield from _hash_group(group)


def runs(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of each ``k`` words that follow one another; fewer words than ``k`` make one run."""
    k = min(k, len(words))
    if not k:
        return words
    found = words[: len(words) - k + 1].copy()
    for j in range(1, k):
        found = found * _U(0xD6E8FEB86659FD93) + words[j: len(words) - k + 1 + j]
    return mixed(found)


def labelled(values: np.ndarray) -> np.ndarray:
    """Tell repeated values apart: the second, third ... occurrence each get another hash."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    again = np.zeros(len(values), bool)
    again[1:] = ordered[1:] == ordered[:-1]
    if not again.any():
        return values
    at = np.arange(len(values))
    nth = at - np.maximum.accumulate(np.where(again, 0, at))
    out = values.copy()
    out[order[again]] = mixed(ordered[again] + nth[again].astype(_U) * _U(0x9E3779B97F4A7C15))
    return out
