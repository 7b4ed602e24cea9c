"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash" (IEEE TKDE 2020), and Moulton and Jiang, "Maximally Consistent Sampling
and the Jaccard Index of Probability Distributions" (ICDM 2018). When no shingle repeats, the
probability Jaccard of two texts equals the ordinary Jaccard index of their shingle sets.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from equirank.llm.text_arrays import (
    GOLDEN_GAMMA,
    SPACE,
    CharacterTables,
    to_code_points,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    lengths_to_range_ids,
    range_hashes,
    find_true_runs,
)

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Shingles:
    """Each text's distinct shingle hashes in ascending order, weighted by occurrence count."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[str | None], size: int, char_tables: CharacterTables
    ) -> "Shingles":
        """Build shingles of `size` words from lowercased, whitespace-tokenized texts.

        A text with fewer than `size` words produces a single shingle.
        """
        code_points, text_offsets = to_code_points(texts)
        word_starts, word_ends = find_true_runs(char_tables.kinds[code_points] != SPACE)
        words = range_hashes(char_tables.lower[code_points], word_starts, word_ends)
        word_offsets = np.searchsorted(word_starts, text_offsets)
        n_words = np.diff(word_offsets)
        counts = np.maximum(n_words - size + 1, 1)
        starts = expand_ranges(word_offsets[:-1], counts)
        hashes = range_hashes(
            words, starts, starts + np.repeat(np.minimum(n_words, size), counts)
        )

        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.append(True, hashes[1:] != hashes[:-1])
        is_first[offsets[:-1]] = True
        distinct_idx = np.flatnonzero(is_first)
        weights = np.diff(distinct_idx, append=len(hashes)).astype(np.float64)
        return cls(
            hashes[distinct_idx], weights, np.searchsorted(distinct_idx, offsets)
        )

    def of_text(self, row: int) -> slice:
        return slice(self.offsets[row], self.offsets[row + 1])

    def shares(self) -> np.ndarray:
        """Return the shingle weights normalized to sum to 1 within each text."""
        totals = np.add.reduceat(self.weights, self.offsets[:-1])
        return self.weights / np.repeat(totals, np.diff(self.offsets))

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each text's shingles and their weights."""
        entries = np.column_stack([self.hashes, self.weights.astype(np.uint64)])
        return [
            xxhash.xxh3_128_digest(part)
            for part in np.split(entries, self.offsets[1:-1])
        ]

    def signatures(self, n_registers: int) -> np.ndarray:
        """Compute ProbMinHash signatures, with one byte per text and register.

        Two texts select the same shingle for a register with a probability equal to their
        probability Jaccard similarity.

        Every shingle seeds a Poisson process whose rate is its weight. Each arrival goes to a
        random register, which keeps the earliest one. A shingle is dropped once its arrival time
        exceeds all of its text's register minima, so a text of n shingles needs about n + m log m
        arrivals for m registers. The draws per active shingle double in each round.
        """
        n_texts = len(self.offsets) - 1
        min_times = np.full(n_texts * n_registers, np.inf)
        signatures = np.zeros(n_texts * n_registers, np.uint8)
        seeds, rates, rows = (
            self.hashes,
            self.weights,
            lengths_to_range_ids(np.diff(self.offsets)),
        )
        elapsed, n_drawn = np.zeros(len(seeds)), 0
        while len(seeds):
            counters = np.arange(n_drawn + 1, max(2 * n_drawn, 1) + 1, dtype=np.uint64)
            bits = mix64(seeds + GOLDEN_GAMMA * counters[:, None]).view(np.int64)
            uniform = ((bits >> 32) + (2**31 + 0.5)) / 2**32
            times = elapsed - np.log(uniform).cumsum(axis=0) / rates
            registers = rows * n_registers + ((bits & 0xFFFFFFFF) * n_registers >> 32)
            np.minimum.at(min_times, registers.ravel(), times.ravel())
            min_idx = np.flatnonzero(times == min_times[registers])
            signatures[registers.ravel()[min_idx]] = bits.ravel()[min_idx] & 0xFF

            stop_times = min_times.reshape(n_texts, n_registers).max(axis=1)
            active = np.flatnonzero(times[-1] < stop_times[rows])
            seeds, rates, rows, elapsed = (
                a[active] for a in (seeds, rates, rows, times[-1])
            )
            n_drawn += len(counters)
        return signatures.reshape(n_texts, n_registers)


class ExactComparer:
    """Checks pairs of texts in a block for an exact probability Jaccard of at least `threshold`."""

    def __init__(self, shingles: Shingles, threshold: float) -> None:
        self._shingles = shingles
        self._threshold = threshold - _ROUNDING_TOLERANCE
        unique_hashes, self._numbers = np.unique(shingles.hashes, return_inverse=True)
        self._scratch = np.zeros(len(unique_hashes))
        self._sizes = np.diff(shingles.offsets)
        self._totals = np.add.reduceat(shingles.weights, shingles.offsets[:-1])

    def matches(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` whose similarity to `row` meets the threshold."""
        shingles = self._shingles
        row_slice = self._shingles.of_text(row)
        entry_idx = expand_ranges(shingles.offsets[candidates], self._sizes[candidates])
        self._scratch[self._numbers[row_slice]] = (
            shingles.weights[row_slice] / self._totals[row]
        )
        row_probs = self._scratch[self._numbers[entry_idx]]
        self._scratch[self._numbers[row_slice]] = 0
        cand_weights = shingles.weights[entry_idx] * (row_probs > 0)

        # If shared shingles make up fractions a and b of the texts' weights, the similarity is at
        # most ab / (a + b - ab). This prunes most pairs before the sort that the exact value needs.
        offsets = lengths_to_offsets(self._sizes[candidates])
        a = np.add.reduceat(row_probs, offsets[:-1])
        b = np.add.reduceat(cand_weights, offsets[:-1]) / self._totals[candidates]
        is_match = (a > 0) & (a * b >= self._threshold * (a + b - a * b))
        for i in np.flatnonzero(is_match):
            x = row_probs[offsets[i] : offsets[i + 1]]
            y = cand_weights[offsets[i] : offsets[i + 1]]
            similarity = probability_jaccard(
                x[x > 0], y[x > 0] / self._totals[candidates[i]]
            )
            is_match[i] = similarity >= self._threshold
        return candidates[is_match]


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Compute two distributions' probability Jaccard from their shared elements' probabilities.

    It is the sum over shared i of 1 / sum_j max(x_j / x_i, y_j / y_i). After sorting by x / y, the
    maximum is the y term up to i and the x term after it, so prefix sums give every denominator.
    """
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(np.sum(1 / ((1 - x.cumsum()) / x + (1 - y.sum() + y.cumsum()) / y)))
