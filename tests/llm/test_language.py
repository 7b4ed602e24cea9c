"""Tests for language identification using held-out accuracy and a naive Bayes reference."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from equirank.llm import jobs
from equirank.llm.language import (
    NgramHashing,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from equirank.sources.local_rows import create_local_dataframe
from tests.llm.support import collect_sorted, make_documents, random_text
from tests.support import physical_plan

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcdeé", "bb": "defghi", "cc": "бвгдеж"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (random_text(rng, 80, alphabet), lang)
        for lang, alphabet in [*ALPHABETS.items()] * 5
    ]
    ignored_rows = [(None, "dd"), ("xyz", None), ("xyz", "und")]
    return fit_language_model(
        create_local_dataframe(spark, rows + ignored_rows, LABELLED_SCHEMA)
    )


def test_held_out_accuracy_meets_threshold(spark, sample):
    labels = jobs.read_corpus_table(spark, sample, "documents").select("doc_id", "lang")
    rows = collect_sorted(jobs.document_languages(spark, sample).join(labels, "doc_id"))
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert len(rows) == labels.count() and 0.25 < len(is_correct) / len(rows) < 0.42
    assert sum(is_correct) / len(is_correct) >= 0.97
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_scores_match_naive_bayes_posteriors(spark):
    def count_ngrams(text: str) -> Counter:
        padded = " " + "".join(c.lower() if c.isalpha() else " " for c in text) + " "
        ngrams = (
            padded[start : start + n]
            for n in (1, 2)
            for start in range(len(padded) - n + 1)
        )
        return Counter(gram for gram in ngrams if gram.strip())

    examples = [("ab ab, ba", "x"), ("abb", "x"), ("Bc cb-a", "y")]
    counts = {
        "x": count_ngrams(examples[0][0]) + count_ngrams(examples[1][0]),
        "y": count_ngrams(examples[2][0]),
    }
    vocab = set(counts["x"] + counts["y"])
    joint_probs = {"x": 2 / 3, "y": 1 / 3}
    for lang, lang_counts in counts.items():
        likelihoods = {
            gram: (lang_counts[gram] + 0.1) / (lang_counts.total() + 0.1 * len(vocab))
            for gram in vocab
        }
        joint_probs[lang] *= math.prod(
            likelihoods.get(gram, 1) for gram in count_ngrams("A b z").elements()
        )

    fitted_model = fit_language_model(
        create_local_dataframe(spark, examples, LABELLED_SCHEMA),
        hashing=NgramHashing(2),
    )
    (row,) = collect_sorted(
        identify_languages(make_documents(spark, ["A b z"]), fitted_model)
    )
    assert row["lang_pred"] == max(joint_probs, key=joint_probs.get)
    assert row["score"] == pytest.approx(
        max(joint_probs.values()) / sum(joint_probs.values()), rel=1e-5
    )


def test_handles_edge_cases_and_scores_long_texts_in_full(spark, model):
    rng = random.Random(1)
    mixed_text = (
        random_text(rng, 40_000, ALPHABETS["aa"])
        + " "
        + random_text(rng, 90_000, ALPHABETS["bb"])
    )
    texts = [None, "", " 12 ?! ²", "ЖБВ", "ЖБВ", mixed_text, "cab"]
    docs = make_documents(spark, texts).withColumn("score", F.lit("clashes"))
    predictions = identify_languages(docs, model)
    rows = collect_sorted(predictions)
    assert model.languages == list(ALPHABETS)
    assert [row["lang_pred"] for row in rows] == ["und"] * 3 + ["cc", "cc", "bb", "aa"]
    assert [row["score"] for row in rows[:3]] == [0, 0, 0]
    assert "Exchange" not in physical_plan(predictions)


def test_filters_out_texts_without_known_ngrams(spark, model):
    filtered_df = filter_by_language_score(
        make_documents(spark, [None, "42", "漢", "fig high"]), model
    )
    assert collect_sorted(filtered_df) == [{"doc_id": 3, "text": "fig high"}]


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        create_local_dataframe(spark, [("same", "z"), ("same", "b")], LABELLED_SCHEMA)
    )
    (row,) = collect_sorted(
        identify_languages(make_documents(spark, ["same"]), tied_model)
    )
    assert (row["lang_pred"], row["score"]) == ("b", 0.5)


def test_empty_tables(spark, model):
    empty_model = fit_language_model(create_local_dataframe(spark, [], LABELLED_SCHEMA))
    assert (
        collect_sorted(identify_languages(make_documents(spark, ["abc"]), empty_model))[
            0
        ]["lang_pred"]
        == "und"
    )
    assert identify_languages(make_documents(spark, []), model).count() == 0


def test_unlabelled_corpus_keeps_texts_with_letters(spark):
    docs = make_documents(spark, [None, "", "4 2", "abc", "漢"]).withColumn(
        "lang", F.lit(None)
    )
    filtered_df = filter_by_language_score(docs, fit_language_model(docs)).select(
        "doc_id"
    )
    assert collect_sorted(filtered_df) == [{"doc_id": 3}, {"doc_id": 4}]


def test_raises_when_model_is_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="128 languages"):
        fit_language_model(spark.range(129).selectExpr("'a' AS text", "id AS lang"))
