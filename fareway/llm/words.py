"""Word boundaries and 64-bit word hashes of a whole text, as numpy arrays.

A text is handled as its UTF-8 bytes.  Work per byte is a handful of array
operations, so long texts cost time in proportion to their length.
"""

from __future__ import annotations

import numpy as np

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

#: ASCII letters in lower case, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def spans(data: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the longest runs without a separator byte."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separators[data]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power(kind: str, base: int, length: int) -> np.ndarray:
    if len(_powers[kind]) < length:
        factors = np.full(max(length, 1 << 16), base, np.uint64)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors)
    return _powers[kind][:length]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span, the same for the same bytes wherever they stand.

    Prefix sums of a polynomial over the bytes give each span's own polynomial
    as a difference, shifted back to exponent zero.
    """
    up = _power("up", _BASE, len(data))
    down = _power("down", pow(_BASE, -1, 2**64), len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * (down[starts] if len(starts) else np.zeros(0, np.uint64)))
