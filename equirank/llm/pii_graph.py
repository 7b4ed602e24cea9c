"""Build skip-chain graphs from texts: candidate PII tokens, their features and their edges.

Tokens are runs of letters and digits. A token is salient if it starts with an uppercase letter, a
digit or a letter of a caseless script, or overlaps a regex match. Salient tokens and their
lowercase repeats in the same text are the nodes; all others are only context. The edge types are:

- chain: consecutive nodes that are close together on the same line;
- repeat: two mentions of the same token, at any distance within the text;
- shared stem: different tokens with the same first four letters or last four digits.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from equirank.llm.crf import UNCLAMPED, Edges, Graph
from equirank.llm.pii_patterns import (
    PII_KINDS,
    Span,
    is_card_number,
    find_pattern_spans,
)
from equirank.llm.text_arrays import (
    DIGIT,
    GOLDEN_GAMMA,
    LOWER,
    UPPER,
    CharacterTables,
    to_code_points,
    mix64,
    lengths_to_range_ids,
    range_hashes,
    find_true_runs,
)

# Label 0 is non-PII, followed by one label per PII kind.
N_LABELS = len(PII_KINDS) + 1

_MAX_GAP = 2
_MIN_REPEAT_LENGTH = 3
_STEM_CHARACTERS = 4


@dataclass(frozen=True)
class _Tokens:
    """Token offsets into the concatenated texts, and the row index of each token's text."""

    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def only(self, indices: np.ndarray) -> "_Tokens":
        return _Tokens(
            self.text_offsets,
            self.starts[indices],
            self.ends[indices],
            self.rows[indices],
        )

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Label each token with the kind of the first span it overlaps, or 0 if there is none."""
        labels = np.zeros(len(self.starts), np.int64)
        for offset, text_spans in zip(self.text_offsets, spans):
            for kind, start, end in reversed(text_spans):
                first = np.searchsorted(self.ends, offset + start, "right")
                labels[first : np.searchsorted(self.starts, offset + end)] = (
                    PII_KINDS.index(kind) + 1
                )
        return labels

    def per_text(self, hashes: np.ndarray) -> np.ndarray:
        """Salt the hashes with the row index so that keys match only within the same text."""
        return hashes + self.rows.astype(np.uint64) * GOLDEN_GAMMA


class Mentions:
    """The skip-chain `graph` for a batch of texts, its `nodes` and each text's regex `matches`."""

    def __init__(
        self, texts: Sequence[str | None], char_tables: CharacterTables
    ) -> None:
        self.matches = [find_pattern_spans(text or "") for text in texts]
        codes, text_offsets = to_code_points(texts, gap=_MAX_GAP + 1)
        kinds = char_tables.kinds[codes]
        lower_codes = char_tables.lower[codes]
        starts, ends = find_true_runs(kinds >= LOWER)
        rows = lengths_to_range_ids(np.diff(np.searchsorted(starts, text_offsets)))
        tokens = _Tokens(text_offsets, starts, ends, rows)
        token_hashes = range_hashes(lower_codes, starts, ends)
        pattern_labels = tokens.labels(self.matches)
        # Any word in a caseless script may be a name, so treat each one as capitalised.
        lower_starts = starts[kinds[starts] == LOWER]
        kinds[lower_starts[~np.strings.islower(codes[lower_starts].view("U1"))]] = UPPER
        is_salient = (kinds[starts] != LOWER) | (pattern_labels > 0)

        domain_spans = [
            [
                s._replace(start=text.index("@", s.start))
                for s in spans
                if s.kind == "email"
            ]
            for text, spans in zip(texts, self.matches)
        ]
        # Email domains do not name a person, so they get no skip edges.
        is_linkable = (ends - starts >= _MIN_REPEAT_LENGTH) & (
            tokens.labels(domain_spans) == 0
        )
        token_keys = tokens.per_text(token_hashes)
        is_repeat = pd.Index(token_keys).isin(token_keys[is_salient & is_linkable])
        node_indices = np.flatnonzero(is_salient | is_repeat)
        self.nodes = tokens.only(node_indices)

        eligible = np.flatnonzero(is_linkable[node_indices])
        keys = token_keys[node_indices[eligible]]
        eligible_is_salient = is_salient[node_indices[eligible]]
        self.graph = Graph(
            examples=self.nodes.rows,
            features=_extract_features(
                tokens,
                node_indices,
                token_hashes,
                codes,
                kinds,
                token_keys[~is_salient],
            ),
            fixed=np.where(
                pattern_labels[node_indices] > 0,
                pattern_labels[node_indices],
                UNCLAMPED,
            ),
            edges=[
                _build_chain_edges(self.nodes, node_indices, codes),
                _build_repeat_edges(eligible, keys, eligible_is_salient),
                _build_shared_stem_edges(
                    self.nodes,
                    eligible[eligible_is_salient],
                    keys[eligible_is_salient],
                    lower_codes,
                    kinds,
                ),
            ],
        )

    def added_spans(self, labels: np.ndarray) -> list[list[Span]]:
        """Merge chained nodes with the same PII label into spans per text, excluding regex matches."""
        labels = np.where(self.graph.fixed == UNCLAMPED, labels, 0)
        src, dst = self.graph.edges[0]
        same_label = labels[src] == labels[dst]
        is_start, is_end = labels > 0, labels > 0
        is_start[dst[same_label]] = is_end[src[same_label]] = False
        spans = [[] for _ in self.matches]
        nodes = self.nodes
        for first, last in zip(np.flatnonzero(is_start), np.flatnonzero(is_end)):
            offset = nodes.text_offsets[nodes.rows[first]]
            start = int(nodes.starts[first] - offset)
            end = int(nodes.ends[last] - offset)
            spans[nodes.rows[first]].append(
                Span(PII_KINDS[labels[first] - 1], start, end)
            )
        return spans


def _extract_features(
    tokens: _Tokens,
    nodes: np.ndarray,
    token_hashes: np.ndarray,
    codes: np.ndarray,
    kinds: np.ndarray,
    lower_case_keys: np.ndarray,
) -> np.ndarray:
    """Return a matrix of 64-bit feature keys with one row per template and one column per node."""
    starts = tokens.starts[nodes]
    ends = tokens.ends[nodes]
    first_kinds = kinds[tokens.starts]
    lengths = tokens.ends - tokens.starts
    n_digits = np.where(first_kinds == DIGIT, lengths.clip(max=20), 0)
    shapes = (n_digits * 64 + first_kinds * 8 + kinds[tokens.ends - 1]).astype(
        np.uint64
    )

    def get_neighbour(values: np.ndarray, offset: int) -> np.ndarray:
        indices = (nodes + offset).clip(0, len(values) - 1)
        exists = (indices == nodes + offset) & (
            tokens.rows[indices] == tokens.rows[nodes]
        )
        return values[indices] * exists

    def encode_char_bigram(positions: np.ndarray) -> np.ndarray:
        first, second = (
            np.where(kinds[idx] >= LOWER, kinds[idx], codes[idx])
            for idx in (positions, positions + 1)
        )
        return first.astype(np.uint64) << np.uint64(32) | second

    also_in_lower_case = pd.Index(
        tokens.only(nodes).per_text(token_hashes[nodes])
    ).isin(lower_case_keys)
    passes_luhn = np.zeros(len(nodes), bool)
    for node in np.flatnonzero((n_digits[nodes] >= 13) & (n_digits[nodes] <= 19)):
        token_text = codes[starts[node] : ends[node]].tobytes().decode("utf-32-le")
        passes_luhn[node] = token_text.isdigit() and is_card_number(token_text)

    left_context = get_neighbour(shapes, -1) + mix64(encode_char_bigram(starts - 2))
    templates = [
        np.zeros(len(nodes)),
        token_hashes[nodes],
        get_neighbour(token_hashes, -1),
        get_neighbour(token_hashes, 1),
        get_neighbour(token_hashes, -1) + mix64(get_neighbour(token_hashes, -2)),
        left_context,
        mix64(left_context) + get_neighbour(token_hashes, -2),
        get_neighbour(shapes, 1) + mix64(encode_char_bigram(ends)),
        encode_char_bigram(starts - 2),
        also_in_lower_case,
        passes_luhn,
    ]
    # Cross every feature with the node's word shape, so a cue like "Dr" does not apply to numbers.
    salts = mix64(
        shapes[nodes] * np.uint64(32)
        + np.arange(len(templates), dtype=np.uint64)[:, None]
    )
    return np.array([values.astype(np.uint64) for values in templates]) + salts


def _build_chain_edges(
    nodes: _Tokens, token_indices: np.ndarray, codes: np.ndarray
) -> Edges:
    is_adjacent = (np.diff(token_indices) == 1) & (
        nodes.starts[1:] - nodes.ends[:-1] <= _MAX_GAP
    )
    same_line = (codes[nodes.ends[:-1]] != ord("\n")) & (
        codes[nodes.starts[1:] - 1] != ord("\n")
    )
    src = np.flatnonzero(is_adjacent & same_line)
    return src, src + 1


def _build_repeat_edges(
    eligible: np.ndarray, keys: np.ndarray, is_salient: np.ndarray
) -> Edges:
    """Build one skip chain over salient mentions, and one from the first over non-salient ones.

    With a single chain, the verb "will" could separate "Dr. Will" from a later "Will".
    """
    salient_chain = np.flatnonzero(is_salient)
    first_mentions = salient_chain[~pd.Index(keys[salient_chain]).duplicated()]
    non_salient_chain = np.concatenate([first_mentions, np.flatnonzero(~is_salient)])
    src, dst = np.hstack(
        [
            _build_skip_edges(eligible[idx], keys[idx])
            for idx in (salient_chain, non_salient_chain)
        ]
    )
    return src, dst


def _build_shared_stem_edges(
    nodes: _Tokens,
    eligible: np.ndarray,
    keys: np.ndarray,
    lower_codes: np.ndarray,
    kinds: np.ndarray,
) -> Edges:
    """Build edges between the first mentions of tokens that share a stem."""
    lengths = nodes.ends - nodes.starts
    first_mentions = eligible[
        ~pd.Index(keys).duplicated() & (lengths[eligible] >= _STEM_CHARACTERS)
    ]
    tokens = nodes.only(first_mentions)
    is_number = kinds[tokens.starts] == DIGIT
    stem_starts = np.where(is_number, tokens.ends - _STEM_CHARACTERS, tokens.starts)
    stem_hashes = np.zeros(len(first_mentions), np.uint64)
    for offset in range(_STEM_CHARACTERS):
        stem_hashes = mix64(stem_hashes + lower_codes[stem_starts + offset])
    return _build_skip_edges(first_mentions, tokens.per_text(stem_hashes))


def _build_skip_edges(nodes: np.ndarray, keys: np.ndarray) -> Edges:
    """Link nodes with equal keys as in a skip list, with strides of 1, 4, 16 and so on.

    Any two of n mentions are then O(log n) edges apart, using O(n) edges instead of all pairs.
    """
    order = np.argsort(keys, kind="stable")
    nodes, keys = nodes[order], keys[order]
    ranks = np.arange(len(keys)) - np.searchsorted(keys, keys)
    src, dst, stride = [], [], 1
    while not src or len(src[-1]):
        idx = np.flatnonzero(
            (keys[:-stride] == keys[stride:]) & (ranks[:-stride] % stride == 0)
        )
        src.append(nodes[idx])
        dst.append(nodes[idx + stride])
        stride *= 4
    return np.concatenate(src), np.concatenate(dst)
