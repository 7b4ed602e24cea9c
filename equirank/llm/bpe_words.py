"""Vectorized byte-pair encoding of words, using speculative tokenization and verification.

A token sequence is the correct BPE output if and only if every adjacent pair encodes to itself in
isolation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A cheap greedy
tokenization can therefore be verified, and only words that fail fall back to iterative merging.

Words are concatenated in one byte array. Their tokens are stored in a parallel array, with each
token id at the offset of its first byte and -1 elsewhere.
"""

import heapq

import numpy as np
import pandas as pd

from equirank.llm.bpe_vocabulary import Vocabulary
from equirank.llm.text_arrays import (
    expand_ranges,
    lengths_to_offsets,
    lengths_to_range_ids,
)

# Vectorized loops iterate once per byte of the longest word, so words above this length are
# handled separately.
_SHORT_WORD_BYTES = 64


class WordEncoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._n_tokens = len(vocabulary.births)
        self._never = len(vocabulary.merges)
        self._lefts, self._rights, self._merged = np.ascontiguousarray(
            vocabulary.merges.T
        )
        self._pairs = pd.Index(self._lefts * self._n_tokens + self._rights)
        self._edges = pd.Index(vocabulary.trie_edges)
        self._reachable = self._reachable_tokens()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return tokens and token offsets for non-empty words `data[offsets[n]:offsets[n + 1]]`."""
        aligned_tokens = self.propose(data, offsets)
        failed_words = self.failing_words(aligned_tokens, offsets)
        lengths = np.diff(offsets)[failed_words]
        is_short = lengths <= _SHORT_WORD_BYTES
        positions = expand_ranges(offsets[failed_words[is_short]], lengths[is_short])
        byte_tokens = self._vocabulary.byte_tokens
        aligned_tokens[positions] = self._merge_short(
            byte_tokens[data[positions]], lengths[is_short]
        )
        for word_id in failed_words[~is_short]:
            word_slice = slice(offsets[word_id], offsets[word_id + 1])
            aligned_tokens[word_slice] = self._merge_long(byte_tokens[data[word_slice]])
        starts = np.flatnonzero(aligned_tokens >= 0)
        return aligned_tokens[starts], np.searchsorted(starts, offsets)

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Propose tokens by greedy longest match, splitting long words into chunks."""
        n_chunks = -(-np.diff(offsets) // _SHORT_WORD_BYTES)
        chunk_indices = expand_ranges(np.zeros_like(n_chunks), n_chunks)
        starts = np.repeat(offsets[:-1], n_chunks) + _SHORT_WORD_BYTES * chunk_indices
        ends = np.append(starts[1:], len(data))
        aligned_tokens = np.full(len(data), -1, np.int64)
        while len(starts):
            aligned_tokens[starts], next_starts = self._longest_tokens(
                data, starts, ends
            )
            active = next_starts < ends
            starts, ends = next_starts[active], ends[active]
        return aligned_tokens

    def _longest_tokens(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Traverse the trie from all starts at once; return longest matches and end offsets."""
        tokens = np.empty_like(starts)
        token_ends = np.empty_like(starts)
        indices = np.arange(len(starts))
        positions = starts
        nodes = np.zeros_like(starts)
        while len(indices):
            nodes = self._edges.get_indexer(nodes * 256 + data[positions]) + 1
            positions = positions + 1
            node_tokens = self._vocabulary.trie_tokens[nodes]
            hits = np.flatnonzero(node_tokens >= 0)
            tokens[indices[hits]], token_ends[indices[hits]] = (
                node_tokens[hits],
                positions[hits],
            )
            active = np.flatnonzero((nodes > 0) & (positions < ends[indices]))
            indices = indices[active]
            positions = positions[active]
            nodes = nodes[active]
        return tokens, token_ends

    def failing_words(
        self, aligned_tokens: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the indices of words whose proposed tokens differ from the exact BPE output."""
        starts = np.flatnonzero(aligned_tokens >= 0)
        tokens = aligned_tokens[starts]
        word_ids = lengths_to_range_ids(np.diff(offsets))[starts]
        invalid = ~self._reachable[tokens]
        pair_idx = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        rank_limits = np.full(len(pair_idx), self._never)
        invalid[pair_idx] |= self._merge_across(
            tokens[pair_idx], tokens[pair_idx + 1], rank_limits
        )
        return np.flatnonzero(np.bincount(word_ids[invalid]))

    def _merge_across(
        self, lefts: np.ndarray, rights: np.ndarray, rank_limits: np.ndarray
    ):
        """Check whether a merge ranked below each pair's limit would cross its token boundary.

        Merges are undone in reverse rank order. The most recently merged token is split, and its
        boundary half is checked against the other token, with the undone merge as the new limit.
        Ties in rank go to the leftmost merge.
        """
        token_ranks = self._vocabulary.births
        crosses_boundary, pair_idx = np.zeros(len(lefts), bool), np.arange(len(lefts))
        while len(pair_idx):
            can_merge = self._ranks(lefts, rights) < rank_limits
            crosses_boundary[pair_idx[can_merge]] = True
            last_ranks = np.maximum(token_ranks[lefts], token_ranks[rights])
            active = np.flatnonzero(~can_merge & (last_ranks >= 0))
            pair_idx, lefts, rights, last_ranks = (
                a[active] for a in (pair_idx, lefts, rights, last_ranks)
            )
            split_right = token_ranks[rights] == last_ranks
            rank_limits = last_ranks + split_right
            lefts = np.where(split_right, lefts, self._rights[last_ranks])
            rights = np.where(split_right, self._lefts[last_ranks], rights)
        return crosses_boundary

    def _reachable_tokens(self) -> np.ndarray:
        """Return a mask of the tokens whose bytes encode back to the same token."""
        reachable = np.ones(self._n_tokens, bool)
        unreachable_merges = self._merge_across(
            self._lefts, self._rights, np.arange(self._never)
        )
        while reachable[self._merged[unreachable_merges]].any():
            reachable[self._merged[unreachable_merges]] = False
            unreachable_merges = ~(reachable[self._lefts] & reachable[self._rights])
        return reachable

    def _ranks(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(lefts * self._n_tokens + rights)
        return np.where(ranks < 0, self._never, ranks)

    def _merge_short(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run exact BPE, applying the lowest-ranked merge of each unfinished word per iteration."""
        aligned_tokens = np.full(len(tokens), -1, np.int64)
        positions = np.arange(len(tokens))
        ranks = self._ranks(tokens, np.roll(tokens, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self._never
            best_keys = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            active = best_keys >> 32 < self._never
            keep_mask = np.repeat(active, lengths)
            finished = np.flatnonzero(~keep_mask)
            aligned_tokens[positions[finished]] = tokens[finished]

            idx = best_keys[active] & 0xFFFFFFFF
            merged = self._merged[best_keys[active] >> 32]
            tokens[idx], keep_mask[idx + 1] = merged, False
            ranks[idx - 1] = self._ranks(tokens[idx - 1], merged)
            ranks[idx] = self._ranks(merged, tokens.take(idx + 2, mode="clip"))
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]
            positions = positions[keep_mask]
            lengths = lengths[active] - 1
        return aligned_tokens

    def _merge_long(self, byte_tokens: np.ndarray) -> list[int]:
        """Run exact BPE on one word in O(n log n) time, using a min-heap of adjacent pairs."""
        size = len(byte_tokens)
        tokens = byte_tokens.tolist()
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))
        ranks = [*self._ranks(byte_tokens[:-1], byte_tokens[1:]).tolist(), self._never]
        heap = sorted(
            rank * size + idx for idx, rank in enumerate(ranks) if rank < self._never
        )
        while heap:
            rank, idx = divmod(heapq.heappop(heap), size)
            if ranks[idx] != rank:
                continue
            right = next_idx[idx]
            tokens[idx], tokens[right], ranks[right] = (
                int(self._merged[rank]),
                -1,
                self._never,
            )
            next_idx[idx], prev_idx[next_idx[right]] = next_idx[right], idx
            for left in (prev_idx[idx], idx):
                if left >= 0 and next_idx[left] < size:
                    pair = tokens[left] * self._n_tokens + tokens[next_idx[left]]
                    ranks[left] = (
                        self._pairs.get_loc(pair)
                        if pair in self._pairs
                        else self._never
                    )
                    if ranks[left] < self._never:
                        heapq.heappush(heap, ranks[left] * size + left)
        return tokens
