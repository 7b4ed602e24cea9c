"""Byte-level BPE encoding and decoding of whole texts, with the ids of the `tokenizers` library.

The vocabulary is broadcast and nothing is shuffled. A task splits a slice of texts into words,
encodes each distinct word once (see `bpe_words`) and gathers the tokens of the rest.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.llm.bpe_vocabulary import WHITESPACE, Vocabulary
from equirank.llm.bpe_words import WordEncoder
from equirank.llm.columns import (
    bounded_slices,
    map_texts,
    sanitize_utf8,
    with_struct_fields,
)
from equirank.llm.text_arrays import expand_ranges, lengths_to_offsets

# The endings that the byte-level split pattern takes off after an apostrophe.
_CONTRACTION_PATTERN = re.compile("'s|'t|'re|'ve|'m|'ll|'d")

# Larger slices repeat more of their words.
_SLICE_BYTES = 2_000_000


class TextEncoder:
    """Encodes slices of texts inside one task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._classes = vocabulary.character_classes
        self._added = vocabulary.added_tokens
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self._word_encoder = WordEncoder(vocabulary)

    def encode(self, texts: Sequence[str | None]) -> pa.ListArray:
        words, first_words = self._split([text or "" for text in texts])
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        occurrences = coded.indices.to_numpy()
        offsets = lengths_to_offsets(pc.binary_length(distinct).to_numpy())
        data = np.frombuffer(distinct.buffers()[2], np.uint8, offsets[-1])
        tokens, token_offsets = self._word_encoder.encode(data, offsets)

        counts = np.diff(token_offsets)
        for content, token in self._added.items():
            if (word := distinct.index(content.encode()).as_py()) >= 0:
                tokens[token_offsets[word]], counts[word] = token, 1
        counts = counts[occurrences]
        ids = tokens.astype(np.int32)[expand_ranges(token_offsets[occurrences], counts)]
        return pa.ListArray.from_arrays(lengths_to_offsets(counts)[first_words], ids)

    def _split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts in UTF-8, and the number of each text's first word."""
        joined = "".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        added = [
            (origin + match.start(), origin + match.end())
            for origin, text in zip(text_offsets.tolist(), texts)
            for match in self._added_pattern.finditer(text)
        ]
        walls = np.zeros(len(joined) + 1, bool)
        walls[text_offsets] = walls[np.array(added, np.intp)] = True
        cuts = self._word_cuts(joined, walls)
        for start, end in added:
            cuts[start + 1 : end] = False

        data = joined.encode()
        byte_cuts = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
        byte_cuts[byte_cuts.copy()] = cuts
        offsets = np.flatnonzero(byte_cuts)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return words, np.searchsorted(np.flatnonzero(cuts), text_offsets)

    def _word_cuts(self, joined: str, walls: np.ndarray) -> np.ndarray:
        """Where the byte-level split pattern starts a word, if nothing may span a wall.

        Words are runs of one class. The last of the white space before a word stands alone, or
        joins that word if it is a plain space. A contraction that starts a word is all of it.
        """
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        classes = self._classes[codes]
        blank = classes == WHITESPACE
        last_blank = blank[:-1] & ~blank[1:] & ~walls[1:-1]
        cuts = walls.copy()
        cuts[1:-1] |= (classes[:-1] != classes[1:]) & ~(
            last_blank & (codes[:-1] == ord(" "))
        )
        cuts[:-2] |= last_blank
        for match in _CONTRACTION_PATTERN.finditer(joined):
            start, end = match.span()
            if cuts[start] and not (walls[start + 1] or walls[end - 1]):
                cuts[start + 1], cuts[end] = False, True
        return cuts


def _decode(spellings: pa.Array, id_lists: pa.Array) -> list[str]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    pieces = spellings.take(pa.array(ids, mask=(ids < 0) | (ids >= len(spellings))))
    first_ids = lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    _, offsets, data = pieces.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(ids) + 1)[first_ids].tolist()
    return [
        str(data[start:end], "utf-8", "replace")
        for start, end in zip(bounds, bounds[1:])
    ]


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add the `token_ids` of each whole text, with no padding, truncation or framing tokens.

    A special token spelled out in a text becomes its id. Null and empty texts have no tokens.
    With `round_trip`, the same pass also adds the `decoded_text` that `decode_tokens` would give.
    Every row is kept, repeated or not, and input columns with the added names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def make_kernel():
        tables = Vocabulary(**shared.value)
        encoder = TextEncoder(tables)

        def encode(texts: pa.Array) -> Sequence:
            ids = encoder.encode(texts.to_pylist())
            return [ids, _decode(tables.spellings, ids)] if round_trip else [ids]

        return encode

    schema = "token_ids array<int>" + (", decoded_text string" if round_trip else "")
    return with_struct_fields(
        docs, map_texts([sanitize_utf8(text)], make_kernel, schema, _SLICE_BYTES)
    )


def decode_tokens(
    docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add, or replace, `decoded_text`: what each row's ids spell, special tokens included.

    Null and unknown ids spell nothing, so a null list gives an empty text. Bytes that are not
    UTF-8, as when ids end inside a character, become replacement characters.
    """
    spellings = docs.sparkSession.sparkContext.broadcast(vocabulary.spellings)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for rows in bounded_slices(pc.list_value_length(id_lists)):
                yield pa.array(_decode(spellings.value, id_lists[rows]), pa.string())

    return docs.withColumn("decoded_text", decode(ids))
