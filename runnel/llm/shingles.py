"""Hashes of word runs, computed over whole texts with numpy inside tasks."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2**64, and their inverses."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << n.bit_length()
        factors = np.full(size, _BASE, np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors)
        factors[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(factors)
    return _powers, _inverses


def scramble(h: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit values that spreads every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words_of(text: str | None) -> list[bytes]:
    """The UTF-8 words of ``text`` between ASCII white space, with A-Z lower-cased; none for null."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range ``data[start:end]``; equal bytes hash alike wherever they stand."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * inverses[starts])


def run_hashes(words: list[bytes], width: int, block: int = 100_000) -> np.ndarray:
    """One hash per run of ``width`` words, in text order; a shorter text is one run.

    Long texts are hashed in blocks of words, so memory follows the block and
    not the text.
    """
    if not words:
        return np.zeros(0, np.uint64)
    width = min(width, len(words))
    parts = []
    for i in range(0, len(words) - width + 1, block):
        some = words[i : i + block + width - 1]
        data = np.frombuffer(b" ".join(some), np.uint8)
        lengths = np.fromiter(map(len, some), np.int64, len(some))
        ends = np.cumsum(lengths + 1) - 1
        parts.append(range_hashes(data, (ends - lengths)[: len(some) - width + 1], ends[width - 1 :]))
    return np.concatenate(parts)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The sorted distinct hashes of the text's runs of ``width`` words."""
    return np.unique(run_hashes(words_of(text), width))
