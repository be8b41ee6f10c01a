"""Words of UTF-8 text found and hashed with numpy, for text of any length in bounded memory.

A word is a run of letters or a number.  Bytes outside ASCII count as letters,
but for Latin-1 signs and general punctuation.  Capitals are known for ASCII and
Latin-1 letters; the hash is that of the lower-case form.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PIECE = 1 << 20

_OTHER, _LETTER, _DIGIT = 0, 1, 2
_CLASS = np.zeros(256, np.uint8)
_CLASS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER
_CLASS[48:58] = _DIGIT
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_END = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])
_JOINS = np.isin(np.arange(256), [ord(c) for c in ".,:/"])  # between two digits these belong to the number
_VALUE = np.random.default_rng(5).integers(1 << 63, size=256).astype(np.uint64)
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFF51AFD7ED558CCD)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@dataclass
class Words:
    start: np.ndarray      # first byte
    end: np.ndarray        # byte after the last
    hash: np.ndarray       # of the lower-case form
    number: np.ndarray     # starts with a digit
    capital: np.ndarray    # a capital and then no other
    after_end: np.ndarray  # a sentence or line ended since the word before, or there is none


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(count, base)])


def mix(hashed: np.ndarray) -> np.ndarray:
    hashed = (hashed ^ (hashed >> np.uint64(32))) * _MIX
    return hashed ^ (hashed >> np.uint64(29))


def _piece(data: np.ndarray, up: np.ndarray, down: np.ndarray) -> list[np.ndarray]:
    kind, low = _CLASS[data], _LOWER[data]
    if (data >= 0xC2).any():
        lead = np.flatnonzero((data[:-1] == 0xC2) | ((data[:-1] == 0xE2) & (data[1:] == 0x80)))
        for k in range(3):
            at = lead[(k < 2) | (data[lead] == 0xE2)] + k
            kind[at[at < len(data)]] = _OTHER
        latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
        low[latin] += 32
    inner = np.flatnonzero(_JOINS[data[1:-1]] & (kind[:-2] == _DIGIT) & (kind[2:] == _DIGIT)) + 1
    ends = np.r_[0, np.cumsum(_END[data], dtype=np.int64)]
    kind[inner] = _DIGIT
    edge = np.flatnonzero(np.diff(np.r_[np.uint8(0), kind, np.uint8(0)]))
    start, end = edge[:-1], edge[1:]
    word = kind[start] != _OTHER if len(edge) else np.zeros(0, bool)
    start, end = start[word], end[word]
    total = np.r_[np.uint64(0), np.cumsum(_VALUE[low] * up[:len(data)])]
    capitals = np.r_[0, np.cumsum(low != data, dtype=np.int32)]
    first = (capitals[np.minimum(start + 2, end)] - capitals[start]) * ((data[start] < 128) | (data[start] == 0xC3))
    size = end - start - (data[start] == 0xC3)
    only = (first == 1) & (capitals[end] - capitals[start] == 1) & (size > 1) & ((low[start] != data[start]) | (data[start] == 0xC3))
    return [start, end, mix((total[end] - total[start]) * down[start]), kind[start] == _DIGIT, only, ends[start], ends[end]]


def find_words(data: np.ndarray) -> Words:
    """All words of ``data``; callers put a line break between texts."""
    up, down = _powers(_BASE, min(PIECE, len(data))), _powers(_INVERSE, min(PIECE, len(data)))
    parts, at, ended = [], 0, 0
    while at < len(data):
        stop = min(at + PIECE, len(data))
        if stop < len(data):
            gaps = np.flatnonzero(data[at:stop] <= 32)
            while not len(gaps) and stop < len(data):  # one run without white space
                stop = min(stop + PIECE, len(data))
                gaps = np.flatnonzero(data[stop - PIECE:stop] <= 32) + max(0, stop - PIECE - at)
            stop = at + int(gaps[-1]) + 1 if len(gaps) else stop
        if stop - at > len(up):
            up, down = _powers(_BASE, stop - at), _powers(_INVERSE, stop - at)
        found = _piece(data[at:stop], up, down)
        for k, shift in ((0, at), (1, at), (5, ended), (6, ended)):
            found[k] = found[k] + shift
        ended += int(np.count_nonzero(_END[data[at:stop]]))
        parts.append(found)
        at = stop
    start, end, hashed, number, capital, before, after = (
        [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, t) for t in (int, int, "u8", bool, bool, int, int)])
    fresh = np.ones(len(start), bool)
    fresh[1:] = before[1:] > after[:-1]
    return Words(start, end, hashed, number, capital, fresh)


def hash_word(word: str) -> np.uint64:
    """The hash that ``find_words`` gives to a single word."""
    return find_words(np.frombuffer(word.encode(), np.uint8)).hash[0]
