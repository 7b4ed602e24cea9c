"""Licence detection by sentence matching, using built-in Spark functions and no shuffle.

A text is split into sentences, and its legal sentences are normalised and mapped to identifiers.
Ordered rules then match the sequence of identifiers. Matching sentences makes line breaks and
comment markers irrelevant, and an unrecognised legal sentence breaks the sequence, so a modified
licence is reported as unknown rather than as the one it resembles. The method follows German,
Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification" (ASE 2010).
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equirank.llm import license_rules as known
from equirank.llm.columns import sanitize_utf8, with_struct_fields

UNKNOWN = "unknown"

# A sentence ends at terminal punctuation before whitespace (except "v.") or a line with no words.
_SENTENCE_END_PATTERN = r"(?<!\b[vV])[.!?][\"')\]]?\s|\n[^\p{L}\p{N}\n]*+\n"
_SPDX_TAG_PATTERN = r"(?i)(spdx-license-identifier:.*)"
_PUNCTUATION_PATTERN = r"[^\p{L}\p{N}.+]+|(?<!\d)[.+]|\.(?!\d)"


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Detect licences in each full text and add these columns, replacing any with the same names:

    - `sentence_ids`: the identifiers of its legal sentences, in order.
    - `licenses`: the distinct licences detected, in order of first mention.
    - `usage`: the strictest of `reserved`, `restricted`, `copyleft` and `permissive` among these;
      `unknown` if there are legal sentences but no rule matches, and `none` if there are none.

    Null and empty texts have no sentences. All rows are kept, including duplicates.
    """
    content = sanitize_utf8(text)
    ids = F.when(
        _has_legal_keywords(content), _extract_sentence_ids(content)
    ).otherwise(F.array())
    return with_struct_fields(docs, _let(ids, _classify_licenses))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _has_legal_keywords(text: Column) -> Column:
    return _has_stem(text, known.LEGAL_STEMS + known.PLAIN_LANGUAGE_GRANTS)


def _has_stem(text: Column, stems: list[str]) -> Column:
    """Check whether any stem occurs. A substring prefilter skips the slower regex for most text."""
    keywords = sorted({max(stem.split(), key=len) for stem in stems})
    pattern = r"\b(?:" + "|".join(stems).replace(" ", r"\W++") + ")"
    return _let(
        F.lower(text),
        lambda t: reduce(or_, map(t.contains, keywords)) & t.rlike(pattern),
    )


def _extract_sentence_ids(text: Column) -> Column:
    def get_sentence_ids(sentence: Column) -> Column:
        ids = _let(_normalise(sentence), _classify_sentence)
        has_legal_stem = _has_stem(sentence, known.LEGAL_STEMS)
        return F.filter(
            ids, lambda sentence_id: (sentence_id != UNKNOWN) | has_legal_stem
        )

    sentences = F.split(
        F.regexp_replace(text, _SPDX_TAG_PATTERN, ". $1. "), _SENTENCE_END_PATTERN
    )
    return F.flatten(
        F.transform(F.filter(sentences, _has_legal_keywords), get_sentence_ids)
    )


def _normalise(sentence: Column) -> Column:
    cleaned = F.regexp_replace(
        F.regexp_replace(F.lower(sentence), _PUNCTUATION_PATTERN, " "), " +", " "
    )
    return _rewrite(F.trim(cleaned), known.EQUIVALENT_PHRASES)


def _rewrite(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(lambda acc, rule: F.regexp_replace(acc, *rule), replacements, text)


def _classify_sentence(sentence: Column) -> Column:
    """Return a sentence's identifiers sorted by position. Unpunctuated lines can yield several."""

    def find_match(text: Column, id_template: str, pattern: str) -> Column:
        expanded_id = F.regexp_replace(
            F.regexp_extract(text, pattern, 0), pattern, id_template
        )
        identifier = (
            F.translate(expanded_id, " ", "-")
            if "$" in id_template
            else F.lit(id_template)
        )
        return F.struct(
            F.regexp_instr(text, F.lit(pattern)).alias("at"), identifier.alias("id")
        )

    def find_matching_ids(grant_text: Column) -> Column:
        clause_matches = [find_match(sentence, *clause) for clause in known.CLAUSES]
        name_matches = [
            find_match(grant_text, *rule) for rule in known.LICENSE_NAME_PATTERNS
        ]
        return F.sort_array(
            F.filter(F.array(*clause_matches, *name_matches), lambda m: m["at"] > 0)
        )["id"]

    # Left-pad the grant so that match positions stay relative to the full sentence.
    grant_text = F.lpad(
        F.regexp_extract(sentence, known.GRANT_PATTERN, 1), F.length(sentence), " "
    )
    ids = _let(grant_text, find_matching_ids)
    return _let(
        ids,
        lambda matches: F.when(F.size(matches) > 0, matches).otherwise(
            F.lit([UNKNOWN])
        ),
    )


def _apply_license_rules(ids: Column) -> Column:
    """Rewrite matching id sequences to `=licence` in rule order and return the distinct licences."""
    rules = [
        (rf"(?<!\S)(?:{pattern})(?!\S)", f"={name}")
        for pattern, name in known.LICENSE_RULES
    ]
    licenses = F.regexp_extract_all(
        _rewrite(F.array_join(ids, " "), rules), F.lit(r"=(\S+)")
    )

    def apply_reserved_fallback(matches: Column) -> Column:
        is_reserved = (F.size(matches) == 0) & F.array_contains(ids, "reserved")
        return F.when(is_reserved, F.lit([known.ALL_RIGHTS_RESERVED])).otherwise(
            matches
        )

    return F.when(
        F.size(ids) > 0, _let(F.array_distinct(licenses), apply_reserved_fallback)
    ).otherwise(F.array())


def _classify_licenses(ids: Column) -> Column:
    def build_result(licenses: Column) -> Column:
        usage = F.when(F.size(ids) == 0, "none")
        for usage_class, pattern in known.USAGE_CLASSES:
            usage = usage.when(F.array_join(licenses, " ").rlike(pattern), usage_class)
        usage = usage.otherwise(UNKNOWN).alias("usage")
        return F.struct(ids.alias("sentence_ids"), licenses.alias("licenses"), usage)

    return _let(_apply_license_rules(ids), build_result)
