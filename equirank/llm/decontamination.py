"""Find and remove benchmark passages in training texts.

The hashes of the benchmark's word windows are broadcast, and each task scans its own texts against
them, so the corpus is never shuffled. Hash matches are checked word by word to rule out collisions.

Words are runs of ASCII digits, ASCII letters and non-ASCII characters, with A-Z lower-cased.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equirank.llm.columns import map_texts, unpack_with_struct_fields, sanitize_utf8
from equirank.llm.text_arrays import (
    to_code_points,
    expand_ranges,
    lengths_to_range_ids,
    range_hashes,
    find_true_runs,
)
from equirank.sources.workspace import checkpoint

WINDOW_WORDS = 10

# Bytes of benchmark text per broadcast. For typical prose, the index is about six times as large.
BENCHMARK_BYTES_PER_PASS = 16_000_000

_ITEM_BYTES = 64
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_FINDINGS_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_SCHEMA}, clean_text string"


class _TokenizedTexts:
    """A batch of texts split into words, with each word's offsets, row index and hash."""

    def __init__(self, texts: Sequence[str | None]) -> None:
        codes, self.text_offsets = to_code_points(texts)
        self.codes = np.where(_in_char_range(codes, "A", "Z"), codes | 0x20, codes)
        is_word_char = (
            _in_char_range(self.codes, "a", "z")
            | _in_char_range(codes, "0", "9")
            | (codes > 0x7F)
        )
        self.starts, self.ends = find_true_runs(is_word_char)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.rows = lengths_to_range_ids(self.counts)
        self.hashes = range_hashes(self.codes, self.starts, self.ends)

    def spelled(self, word_indices: np.ndarray) -> Iterator[str]:
        joined = self.codes.tobytes().decode("utf-32-le") if len(word_indices) else ""
        bounds = zip(
            self.starts[word_indices].tolist(), self.ends[word_indices].tolist()
        )
        return (joined[start:end] for start, end in bounds)


def _in_char_range(codes: np.ndarray, first: str, last: str) -> np.ndarray:
    return (codes >= ord(first)) & (codes <= ord(last))


@dataclass(frozen=True)
class _WindowIndex:
    """An index of the distinct word windows in a set of benchmark items, sorted by hash."""

    hashes: np.ndarray
    occupied: (
        np.ndarray
    )  # prefilter on low hash bits, so most windows skip the binary search
    lengths: np.ndarray
    distinct_lengths: list[int]
    first_words: np.ndarray  # each window's start offset in `word_ids`
    word_ids: np.ndarray
    vocabulary: dict[str, int]
    item_offsets: np.ndarray  # each window's range in `items`
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, benchmark: pa.Table, window_words: int) -> "_WindowIndex":
        words = _TokenizedTexts(benchmark["text"].to_pylist())
        vocabulary = {}
        word_strings = words.spelled(np.arange(len(words.starts)))
        word_ids = np.fromiter(
            (vocabulary.setdefault(w, len(vocabulary)) for w in word_strings), "i4"
        )

        n_windows = np.minimum(
            words.counts, np.maximum(words.counts - window_words + 1, 1)
        )
        items = lengths_to_range_ids(n_windows)
        starts = expand_ranges(words.offsets[:-1], n_windows)
        lengths = np.minimum(words.counts, window_words)[items]
        ngrams = np.full((len(starts), window_words), -1, np.int32)
        for offset in range(window_words):
            ngrams[lengths > offset, offset] = word_ids[
                starts[lengths > offset] + offset
            ]
        hashes = range_hashes(words.hashes, starts, starts + lengths)

        order = np.lexsort([*ngrams.T, hashes])
        is_new_window = np.diff(ngrams[order], axis=0, prepend=np.int32(-2)).any(axis=1)
        is_new_item = is_new_window | (np.diff(items[order], prepend=-1) != 0)
        windows = order[is_new_window]
        occupied = np.zeros(1 << max(20, (8 * len(windows)).bit_length()), bool)
        occupied[hashes[windows].view(np.int64) & (len(occupied) - 1)] = True
        return cls(
            hashes=hashes[windows],
            occupied=occupied,
            lengths=lengths[windows].astype(np.int32),
            distinct_lengths=np.unique(lengths).tolist(),
            first_words=starts[windows].astype(np.int32),
            word_ids=word_ids,
            vocabulary=vocabulary,
            item_offsets=np.flatnonzero(
                np.append(is_new_window[is_new_item], True)
            ).astype(np.int32),
            items=items[order[is_new_item]].astype(np.int32),
            item_ids=benchmark["item_id"].to_pylist(),
        )

    def occurrences(
        self, words: _TokenizedTexts, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first-word index and window index of each verified match of `length` words."""
        starts = np.arange(len(words.hashes) - length + 1)
        hashes = range_hashes(words.hashes, starts, starts + length)
        starts = starts[self.occupied[hashes.view(np.int64) & (len(self.occupied) - 1)]]
        starts = starts[words.rows[starts] == words.rows[starts + length - 1]]
        lower_bounds = np.searchsorted(self.hashes, hashes[starts], "left")
        n_candidates = (
            np.searchsorted(self.hashes, hashes[starts], "right") - lower_bounds
        )
        starts = np.repeat(starts, n_candidates)
        windows = expand_ranges(lower_bounds, n_candidates)

        word_ids = np.full(len(words.hashes), -1, np.int32)
        word_indices = np.flatnonzero(
            _build_coverage_mask(len(word_ids), starts, length)
        )
        word_ids[word_indices] = [
            self.vocabulary.get(word, -1) for word in words.spelled(word_indices)
        ]
        is_match = self.lengths[windows] == length
        for offset in range(length):
            expected = self.word_ids.take(
                self.first_words[windows] + offset, mode="clip"
            )
            is_match &= word_ids[starts + offset] == expected
        return starts[is_match], windows[is_match]

    def ids_of(self, windows: np.ndarray) -> set[str]:
        """Return the ids of the benchmark items that contain any of the given windows."""
        windows = np.unique(windows)
        starts = self.item_offsets[windows]
        items = self.items[
            expand_ranges(starts, self.item_offsets[windows + 1] - starts)
        ]
        return {self.item_ids[item] for item in np.unique(items)} - {None}


def _build_coverage_mask(n_words: int, starts: np.ndarray, length: int) -> np.ndarray:
    covered = np.zeros(n_words, bool)
    for offset in range(length):
        covered[starts + offset] = True
    return covered


def _scan_texts(
    index: _WindowIndex,
    texts: pa.Array,
    previous_ids: pa.Array,
    previous_spans: pa.Array,
):
    """Scan a batch of texts against the index and merge in the findings of earlier passes."""
    texts = texts.to_pylist()
    words = _TokenizedTexts(texts)
    item_ids = [set(ids or ()) for ids in previous_ids.to_pylist()]
    hit_mask = np.zeros(len(words.starts), bool)
    for text_offset, spans in zip(words.text_offsets, previous_spans.to_pylist()):
        for span in spans or ():
            start, end = np.searchsorted(
                words.starts, text_offset + [span["start"], span["end"]]
            )
            hit_mask[start:end] = True

    for length in index.distinct_lengths:
        start_indices, windows = index.occurrences(words, length)
        hit_mask |= _build_coverage_mask(len(hit_mask), start_indices, length)
        rows, bounds = np.unique(words.rows[start_indices], return_index=True)
        for row, matched_windows in zip(rows, np.split(windows, bounds[1:])):
            item_ids[row] |= index.ids_of(matched_windows)

    n_hit = np.bincount(words.rows[hit_mask], minlength=len(texts))
    spans = [[] for _ in texts]
    clean_texts = [None] * len(texts)
    for row in np.flatnonzero(n_hit):
        row_slice = slice(words.offsets[row], words.offsets[row + 1])
        start_indices, end_indices = find_true_runs(hit_mask[row_slice])
        span_starts = (
            words.starts[row_slice][start_indices] - words.text_offsets[row]
        ).tolist()
        span_ends = (
            words.ends[row_slice][end_indices - 1] - words.text_offsets[row]
        ).tolist()
        spans[row] = list(zip(span_starts, span_ends))
        clean_texts[row] = "".join(
            texts[row][a:b] for a, b in zip([0, *span_ends], [*span_starts, None])
        )
    return words.counts, n_hit, [sorted(ids) for ids in item_ids], spans, clean_texts


def _partition_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark and hash-partition it into parts of up to roughly `max_bytes`."""
    items = benchmark.select(
        *[sanitize_utf8(name).alias(name) for name in ("item_id", "text")]
    )
    items = items.filter("text IS NOT NULL").distinct()
    item_bytes = (
        F.octet_length(F.concat_ws("", "item_id", "text")).cast("long") + _ITEM_BYTES
    )
    n_partitions = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / max_bytes)
    partition_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions))
    return [items.filter(partition_id == i) for i in range(n_partitions)]


def _build_findings_column(items: DataFrame, window_words: int) -> Column:
    """Build a column that merges `found` with the matches of `items` in the `text` column."""
    index = _WindowIndex.of(items.toArrow(), window_words)
    broadcast_index = items.sparkSession.sparkContext.broadcast(vars(index))

    def make_kernel():
        return lambda *columns: _scan_texts(
            _WindowIndex(**broadcast_index.value), *columns
        )

    inputs = [sanitize_utf8("text"), F.col("found.item_ids"), F.col("found.spans")]
    return map_texts(inputs, make_kernel, _FINDINGS_SCHEMA)


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str,
    window_words: int,
    bytes_per_pass: int,
) -> DataFrame:
    """Return each document as a `row` struct, with its `text` and its findings in `found`."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    null_findings = F.lit(None).cast(
        f"struct<item_ids: array<string>, spans: {_SPANS_SCHEMA}>"
    )
    scanned = docs.select(F.struct("*"), text, null_findings).toDF(
        "row", "text", "found"
    )
    for pass_index, items in enumerate(_partition_benchmark(benchmark, bytes_per_pass)):
        # Checkpoint the previous pass so that a task needs only one broadcast index at a time.
        scanned = checkpoint(scanned) if pass_index else scanned
        findings = F.explode(F.array(_build_findings_column(items, window_words)))
        scanned = scanned.select("row", "text", findings.alias("found"))
    return scanned


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Scan each text in full and flag the words covered by a matching benchmark window.

    `benchmark` has `item_id` and `text`. A window is `window_words` consecutive words of an item,
    or all words of a shorter item. A benchmark larger than `bytes_per_pass` takes multiple passes
    and gives the same result. Adds these columns, replacing any with the same names:

    - `n_words` and `n_hit`: the total and flagged word counts.
    - `item_ids`: the distinct ids of the matched items, as sorted strings.
    - `spans`: the runs of flagged words, as code point offsets with an exclusive end.
    - `clean_text`: the text with those spans removed.

    Null and empty texts in either input have no words and are left unchanged. An item with a null
    id flags words but is not listed. Duplicate items count once; duplicate documents are all kept.
    """
    scanned = _scan_documents(docs, benchmark, text, window_words, bytes_per_pass)
    findings = F.col("found").withField(
        "clean_text", F.coalesce("found.clean_text", "text")
    )
    return unpack_with_struct_fields(scanned, findings)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Drop rows in which `find_benchmark_passages` flags any word, leaving the rest unchanged."""
    scanned = _scan_documents(docs, benchmark, text, window_words, bytes_per_pass)
    return scanned.filter("found.n_hit = 0").select("row.*")
