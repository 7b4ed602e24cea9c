"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from equirank.llm.jobs import DEFAULT_TOKENIZER
from tests.llm.support import collect_sorted, random_text, write_corpus
from tests.support import stop

RNG = random.Random(0)
CLEAN, ORIGINAL, QUESTION, OTHER = (
    random_text(RNG, n, "abcdefgh") for n in (100_000, 200, 15, 80)
)
TEXTS = [
    CLEAN,
    ORIGINAL,
    None,
    "",
    "12 34",
    ORIGINAL,
    f"{ORIGINAL} bad",
    f"fed {QUESTION}.",
]
TEXTS += [
    f"{OTHER} from 10.1.2.3",
    random_text(RNG, 50, "stuvwxyz"),
    random_text(RNG, 50, "stuvwxyz"),
]
DOCUMENTS = pa.table(
    {
        "doc_id": range(len(TEXTS)),
        "text": TEXTS,
        "lang": ["aa"] * 9 + ["zz", None],
        "source": [None] + ["web"] * 10,
        "n_chars": [len(text or "") for text in TEXTS],
        **dict.fromkeys(
            ["score", "node", "row", "found", "token_ids"], ["extra"] * len(TEXTS)
        ),
    }
).take([*range(len(TEXTS)), 9])
BENCHMARK = {"item_id": [1], "text": [QUESTION]}


def test_pipeline_applies_each_stage_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(tmp_path / "data", documents=DOCUMENTS, benchmark=BENCHMARK)
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], stop)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, data_dir, tmp_path)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, stop) for n, _ in stages[:2]] + stages[2:]
    )
    tokenized_docs = collect_sorted(corpus_pipeline.run(spark, data_dir, tmp_path))

    doc_ids_by_stage = []
    for name, _ in stages[:-1]:
        marker = json.loads((tmp_path / f"{name}.json").read_text())
        stage_output = pq.read_table(tmp_path / marker["table"])
        assert stage_output.schema == DOCUMENTS.schema
        doc_ids_by_stage.append(sorted(stage_output["doc_id"].to_pylist()))
    assert doc_ids_by_stage == [
        [0, 1, 5, 6, 7, 8, 9, 9, 10],
        [0, 1, 7, 8, 9, 10],
        *[[0, 1, 8, 9, 10]] * 2,
    ]

    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    expected = [CLEAN, ORIGINAL, f"{OTHER} from <IP>", *TEXTS[9:]]
    assert [tokenizer.decode(row["token_ids"]) for row in tokenized_docs] == expected
    assert all(row["round_trips"] for row in tokenized_docs)
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(
            spark, write_corpus(tmp_path / "new", documents=DOCUMENTS), tmp_path
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=DOCUMENTS.slice(0, 0), benchmark=BENCHMARK
    )
    assert corpus_pipeline.run(spark, data_dir).count() == 0
