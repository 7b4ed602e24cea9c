"""PII detection and masking with a skip-chain conditional random field (CRF).

Regex matches are treated as fixed labels. The CRF adds what regexes cannot find: names, and
truncated or concatenated numbers. Its skip edges propagate evidence from one mention, such as a
title or an email address, to distant mentions of the same or a similar token.

The model is broadcast and each task tags whole texts, so no shuffle is needed.
"""

import random
from collections.abc import Iterable, Sequence
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equirank.llm.columns import map_texts, unpack_with_struct_fields, sanitize_utf8
from equirank.llm.crf import UNCLAMPED, RandomField, fit_random_field
from equirank.llm.pii_examples import inject_synthetic_mentions
from equirank.llm.pii_graph import N_LABELS, Mentions
from equirank.llm.pii_patterns import (
    Span,
    sort_spans_by_kind,
    mask_spans,
    add_residual_matches,
)
from equirank.llm.text_arrays import CharacterTables

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def fit_tagger(examples: Iterable[tuple[str, Sequence[Span]]]) -> RandomField:
    """Train on annotated texts, which must fit in memory. Regex matches need no annotation."""
    texts, spans = zip(*examples)
    mentions = Mentions(texts, CharacterTables())
    labels = mentions.nodes.labels(spans)
    fixed_labels = mentions.graph.fixed
    labels[fixed_labels != UNCLAMPED] = fixed_labels[fixed_labels != UNCLAMPED]
    return fit_random_field(mentions.graph, labels, N_LABELS)


def fit_tagger_on_corpus(
    docs: DataFrame,
    text: str = "text",
    n_examples: int = 800,
    max_example_bytes: int = 1_000,
    seed: int = 0,
) -> RandomField:
    """Train without annotations by injecting synthetic mentions into a sample of the corpus.

    The sample is bounded: at most `n_examples` distinct texts of at most `max_example_bytes`,
    selected by hash. If fewer are available they are reused, and if there are none, the mentions
    are injected among random words.
    """
    texts = docs.select(sanitize_utf8(text).alias("text"))
    texts = texts.filter(F.octet_length("text") <= max_example_bytes)
    sample_hash = F.xxhash64("text", F.lit(seed))
    candidates = texts.filter(
        F.pmod(sample_hash, F.lit(docs.count() + 1)) < 20 * n_examples
    ).distinct()
    sample = [
        row.text for row in candidates.orderBy(sample_hash, "text").take(n_examples)
    ]
    rng = random.Random(seed)
    base_texts = islice(cycle(sample or [""]), n_examples)
    return fit_tagger(
        inject_synthetic_mentions(base_text, rng) for base_text in base_texts
    )


def _build_findings_column(docs: DataFrame, tagger: RandomField, text: str) -> Column:
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(tagger))

    def make_kernel():
        crf = RandomField(**broadcast_params.value)
        char_tables = CharacterTables()

        def tag_batch(batch: pa.Array) -> Sequence:
            texts = batch.to_pylist()
            mentions = Mentions(texts, char_tables)
            predicted_spans = mentions.added_spans(crf.likeliest_labels(mentions.graph))
            spans = [
                sort_spans_by_kind(add_residual_matches(raw, matched + predicted))
                for raw, matched, predicted in zip(
                    texts, mentions.matches, predicted_spans
                )
            ]
            masked_texts = [
                mask_spans(raw, text_spans) if text_spans else None
                for raw, text_spans in zip(texts, spans)
            ]
            return mentions.matches, spans, masked_texts

        return tag_batch

    schema = f"pattern_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}, masked_text string"
    return map_texts([sanitize_utf8(text)], make_kernel, schema)


def detect_pii(docs: DataFrame, tagger: RandomField, text: str = "text") -> DataFrame:
    """Detect PII in each full text, adding or overwriting these columns:

    - `pattern_spans`: regex matches for email and IP addresses, card numbers and phone numbers.
    - `spans`: regex matches, CRF predictions (including `person`) and matches exposed by masking.
    - `masked_text`: the text with a tag such as <EMAIL> for each span. No regex matches remain.

    Span offsets are in code points with an exclusive end. Spans are sorted by kind and then start,
    and spans of different kinds may overlap. A token whose labels tie is treated as non-PII. Null
    and empty texts have no spans and are unchanged. All rows are kept, including duplicates.
    """
    tagged = docs.select(
        F.struct("*"), text, _build_findings_column(docs, tagger, text)
    )
    findings = F.col("found").withField(
        "masked_text", F.coalesce("found.masked_text", "text")
    )
    return unpack_with_struct_fields(tagged.toDF("row", "text", "found"), findings)


def mask_pii(
    docs: DataFrame, tagger: RandomField, text: str = "text", length: str | None = None
) -> DataFrame:
    """Replace each text with its `masked_text` (see `detect_pii`) without adding columns.

    `length` names an optional character count column, which is recomputed for masked rows.
    """
    masked_text = F.explode(
        F.array(_build_findings_column(docs, tagger, text)["masked_text"])
    )
    tagged = docs.select(F.struct("*"), masked_text).toDF("row", "masked")
    row = F.col("row").withField(text, F.coalesce("masked", F.col("row")[text]))
    if length is not None:
        row = row.withField(
            length, F.coalesce(F.length("masked"), F.col("row")[length])
        )
    return tagged.select(row.alias("row")).select("row.*")
