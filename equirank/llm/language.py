"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training is one scan in which each task pre-aggregates its counts, so the shuffle and the model are
bounded by languages times buckets. Scoring is one scan against the broadcast model.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equirank.llm.columns import (
    map_texts,
    text_slices,
    sanitize_utf8,
    with_struct_fields,
)
from equirank.llm.text_arrays import LOWER, UPPER, CharacterTables, to_code_points

UNDETERMINED = "und"

# Upper limit on languages times buckets, which keeps the broadcast matrix within 128 MiB.
MAX_MODEL_CELLS = 2**25

_HASH_MULTIPLIER = 0x9E3779B1
_BLOCK_CHARACTERS = 65_536


@dataclass(frozen=True)
class NgramHashing:
    """Feature hashing of n-grams of 1 to `longest` characters into 2 ** `bits` buckets."""

    longest: int = 4
    bits: int = 18

    def sparse_rows(
        self, letters: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the hashed n-grams as sparse matrix blocks of (rows, row offsets, buckets).

        The buckets array has one row per n-gram length and one column per position. A long text
        spans multiple blocks. N-grams with no letters hash to bucket 0.
        """
        bounds = offsets - self.longest
        for start in range(0, bounds[-1], _BLOCK_CHARACTERS):
            end = min(start + _BLOCK_CHARACTERS, bounds[-1])
            buckets = np.empty((self.longest, end - start), np.intp)
            rolling_hash = np.zeros(end - start, np.uint32)
            for n in range(self.longest):
                rolling_hash = (
                    rolling_hash * np.uint32(0x01000193) + letters[start + n : end + n]
                )
                mixed_hash = rolling_hash * np.uint32(
                    pow(_HASH_MULTIPLIER, n + 1, 2**32)
                )
                buckets[n] = mixed_hash >> np.uint32(32 - self.bits)
            start_row = np.searchsorted(bounds, start, "right") - 1
            end_row = np.searchsorted(bounds, end)
            yield np.arange(start_row, end_row), bounds[start_row : end_row + 1].clip(
                start, end
            ) - start, buckets


@dataclass(frozen=True)
class LanguageModel:
    """Sorted languages with their log priors, and a row of bucket log probabilities for each."""

    hashing: NgramHashing
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    hashing: NgramHashing = NgramHashing(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a naive Bayes model from per-label n-gram counts over the full texts.

    Rows with a null text or label, or labelled `und`, are ignored; duplicate rows count each time.
    If no rows remain, the model has no languages. Raises ValueError if the number of labels would
    make the model exceed `MAX_MODEL_CELLS`.
    """
    examples = labelled_docs.select(
        sanitize_utf8(text).alias("text"), sanitize_utf8(label).alias("label")
    )
    examples = examples.filter(F.col("label") != UNDETERMINED)
    max_languages = MAX_MODEL_CELLS >> hashing.bits
    labels = sorted(
        row.label for row in examples.select("label").distinct().take(max_languages + 1)
    )
    if len(labels) > max_languages:
        raise ValueError(
            f"{hashing.bits} hash bits leave room for {max_languages} languages at most"
        )

    # Bucket 0 holds the document count, since no n-gram with a letter is expected to hash there.
    counts = _count_ngrams_by_bucket(examples.dropna(), labels, hashing)
    has_docs = counts[:, 0] > 0
    doc_counts = counts[has_docs, 0]
    counts = counts[has_docs]
    seen_mask = counts.any(axis=0)
    seen_mask[0] = False
    smoothed = counts[:, seen_mask] + smoothing
    # Buckets unseen in training are uninformative, so their weight stays 0 for every language.
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen_mask] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    languages = [name for name, is_present in zip(labels, has_docs) if is_present]
    return LanguageModel(
        hashing, languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def _count_ngrams_by_bucket(
    examples: DataFrame, labels: list[str], hashing: NgramHashing
) -> np.ndarray:
    n_cells = len(labels) << hashing.bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter_table = _build_letter_table()
        label_array = pa.array(labels, pa.string())
        counts = np.zeros(n_cells, np.int64)
        doc_counts = np.zeros(len(labels), np.int64)
        for batch in batches:
            label_ids = (
                pc.index_in(batch["label"], label_array).to_numpy().astype(np.intp)
            )
            np.add.at(doc_counts, label_ids, 1)
            for chunk in text_slices(batch["text"]):
                codes, offsets = to_code_points(
                    batch["text"][chunk].to_pylist(), hashing.longest
                )
                for rows, starts, buckets in hashing.sparse_rows(
                    letter_table[codes], offsets
                ):
                    buckets += np.repeat(
                        label_ids[chunk][rows] << hashing.bits, np.diff(starts)
                    )
                    np.add.at(counts, buckets.ravel(), 1)
        counts[:: 1 << hashing.bits] = doc_counts
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    partial_counts = examples.mapInArrow(count_partition, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_cells, np.int64)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(len(labels), 1 << hashing.bits)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of each full text, and its probability `score`.

    Null texts and texts with no letters get `und` and 0, as does every text if the model has no
    languages. Ties go to the language that sorts first. All rows are kept, including duplicates,
    and existing columns with these names are replaced.
    """
    return with_struct_fields(docs, _build_prediction_column(docs, model, text))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.65
) -> DataFrame:
    """Filter to rows where `identify_languages` predicts a language scoring at least `min_score`.

    A model with no languages cannot score texts, so every text containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(sanitize_utf8(text).rlike(r"\p{L}"))
    score = _build_prediction_column(docs, model, text)["score"]
    return docs.filter((score > 0) & (score >= min_score))


def _build_prediction_column(
    docs: DataFrame, model: LanguageModel, text: str
) -> Column:
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    hashing = model.hashing
    log_priors = model.log_priors
    labels = np.array([*model.languages, UNDETERMINED], object)

    def make_kernel():
        letter_table = _build_letter_table()

        def predict(texts: pa.Array) -> Sequence:
            if not len(log_priors):
                return [UNDETERMINED] * len(texts), np.zeros(len(texts))
            codes, offsets = to_code_points(texts.to_pylist(), hashing.longest)
            letters = letter_table[codes]
            log_scores = np.zeros((len(texts), len(log_priors)))
            for rows, starts, buckets in hashing.sparse_rows(letters, offsets):
                for label_id, weights in enumerate(broadcast_weights.value):
                    position_scores = (
                        weights.take(buckets).sum(axis=0).astype(np.float64)
                    )
                    log_scores[rows, label_id] += np.add.reduceat(
                        position_scores, starts[:-1]
                    )
            log_scores += log_priors
            posterior = 1 / np.exp(
                log_scores - log_scores.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_letter = np.maximum.reduceat(letters, offsets[:-1]) > 0
            return (
                labels[np.where(has_letter, log_scores.argmax(axis=1), -1)],
                posterior * has_letter,
            )

        return predict

    return map_texts(
        [sanitize_utf8(text)], make_kernel, "lang_pred string, score double"
    )


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letters to lower case and all other code points to 0."""
    char_tables = CharacterTables()
    return char_tables.lower * (
        (char_tables.kinds == LOWER) | (char_tables.kinds == UPPER)
    )
