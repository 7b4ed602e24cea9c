"""Texts as flat NumPy arrays, for vectorized tokenization and hashing within a task."""

import sys
from collections.abc import Sequence

import numpy as np

# Character classes. Caseless letters count as LOWER, and classes >= LOWER are word characters.
SPACE, SYMBOL, LOWER, UPPER, DIGIT = range(5)

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_RANGES_PER_BLOCK = 32_768


class CharacterTables:
    """Lookup tables from code point to character class (`kinds`) and lowercase form (`lower`)."""

    def __init__(self) -> None:
        self.lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        all_chars = self.lower.view("U1")
        letters = np.flatnonzero(np.strings.isalpha(all_chars))
        uppercase = letters[np.strings.isupper(all_chars[letters])]
        self.kinds = np.full(len(all_chars), SYMBOL, np.uint8)
        self.kinds[np.strings.isspace(all_chars)] = SPACE
        self.kinds[letters] = LOWER
        self.kinds[uppercase] = UPPER
        self.kinds[ord("0") : ord("9") + 1] = DIGIT
        self.lower[uppercase] = [ord(chr(code).lower()[0]) for code in uppercase]


def to_code_points(
    texts: Sequence[str | None], gap: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, with `gap` newlines before, between and after them.

    Returns the code points and the start offset of each text, followed by the total length.
    Null texts are treated as empty.
    """
    texts = [text or "" for text in texts]
    joined = ("\n" * gap).join(["", *texts, ""])
    offsets = np.cumsum([gap, *(len(text) + gap for text in texts)])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), offsets


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths of consecutive ranges to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_range_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the range index of each element, given the lengths of consecutive ranges."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each `values[start:end]`. Ranges must be ascending and may overlap.

    The polynomial hash of a range is a difference of two prefix sums, so overlaps add no work.
    """
    hashes = np.empty(len(starts), np.uint64)
    for block_start in range(0, len(starts), _RANGES_PER_BLOCK):
        block = slice(block_start, block_start + _RANGES_PER_BLOCK)
        offset = starts[block_start]
        lows = starts[block] - offset
        highs = ends[block] - offset
        sums = _powers(_BASE, highs[-1] + 1)
        sums[1:] *= values[offset : offset + highs[-1]]
        np.cumsum(sums, out=sums)
        poly_hashes = (sums[highs] - sums[lows]) * _powers(_BASE_INVERSE, lows[-1] + 1)[
            lows
        ]
        hashes[block] = mix64(poly_hashes + (highs - lows).astype(np.uint64))
    return hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
