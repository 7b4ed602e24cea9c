"""Load a byte-level BPE tokenizer file into flat lookup tables for the encoder to broadcast."""

import json
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

# Character classes used by the byte-level pre-tokenizer regex.
OTHER, LETTER, NUMBER, WHITESPACE = range(4)

# Printable bytes, which map to themselves in a tokenizer file. The rest map to U+0100 onwards,
# in order.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables. Tokens are indexed by id, merges by rank, and trie nodes from 0 (root)."""

    spellings: pa.Array  # token id -> bytes
    byte_tokens: np.ndarray  # byte -> token id
    merges: np.ndarray  # merge rank -> (left, right, merged) token ids
    births: np.ndarray  # token id -> rank of the merge that produces it, or -1
    trie_edges: (
        np.ndarray
    )  # edge n, encoded as parent * 256 + byte, leads to node n + 1
    trie_tokens: np.ndarray  # trie node -> id of the token that ends there, or -1
    added_tokens: dict[str, int]  # matched in the raw text, before pre-tokenization
    character_classes: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file in the JSON format of the `tokenizers` library.

    Raises ValueError for unsupported options, such as a normalizer or an end-of-word suffix.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_config(config)
    ids = config["model"]["vocab"]
    remapped = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_to_code = {byte: byte for byte in _VISIBLE_BYTES} | {
        b: 256 + n for n, b in enumerate(remapped)
    }
    code_to_byte = {code: byte for byte, code in byte_to_code.items()}
    token_bytes = {
        ids[token]: token.translate(code_to_byte).encode("latin-1", "replace")
        for token in ids
    }
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}

    pairs = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    merges = np.array(
        [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
    ).reshape(-1, 3)
    byte_tokens = np.array(
        [ids[chr(byte_to_code[byte])] for byte in range(256)], np.int64
    )
    token_ranks = np.full(max([*token_bytes, *added_tokens.values()]) + 1, -1, np.int64)
    ranks = token_ranks[merges[:, 2]] = np.arange(len(merges))
    if (token_ranks[merges[:, 2]] != ranks).any() or (
        token_ranks[merges[:, :2]] >= ranks[:, None]
    ).any():
        raise ValueError(
            "each token must come from one merge, of tokens that were made earlier"
        )

    bpe_tokens = [*byte_tokens.tolist(), *merges[:, 2].tolist()]
    trie_edges, trie_tokens = _build_trie(
        {token: token_bytes[token] for token in bpe_tokens}
    )
    token_bytes |= {token: content.encode() for content, token in added_tokens.items()}
    return Vocabulary(
        spellings=pa.array(
            [token_bytes.get(n, b"") for n in range(len(token_ranks))],
            pa.large_binary(),
        ),
        byte_tokens=byte_tokens,
        merges=merges,
        births=token_ranks,
        trie_edges=trie_edges,
        trie_tokens=trie_tokens,
        added_tokens=added_tokens,
        character_classes=_build_character_classes(),
    )


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _build_trie(token_bytes: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    children, terminal_nodes = {}, []
    for byte_sequence in token_bytes.values():
        node = 0
        for byte in byte_sequence:
            node = children.setdefault(node * 256 + byte, len(children) + 1)
        terminal_nodes.append(node)
    tokens = np.full(len(children) + 1, -1, np.int64)
    tokens[terminal_nodes] = list(token_bytes)
    return np.fromiter(children, np.int64), tokens


@cache
def _build_character_classes() -> np.ndarray:
    """Classify every code point, using the same Unicode version as `tokenizers`."""
    # Skip surrogates (not characters) and planes above 3 (only tags and private use).
    codes = np.r_[0:0xD800, 0xE000:0x40000].astype(np.uint32)
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}"),
        (NUMBER, r"\p{N}"),
        (WHITESPACE, r"\s"),
    ):
        splitter = pre_tokenizers.Split(Regex(f"[^{pattern}]+"), "removed")
        for _, (start, end) in splitter.pre_tokenize_str(
            codes.tobytes().decode("utf-32-le")
        ):
            classes[codes[start:end]] = char_class
    return classes
