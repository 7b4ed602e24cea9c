"""Tests for text file sources, the shared folder and the CLI."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from equirank import cli
from equirank.plans import backtests
from equirank.sources import files
from equirank.sources.text_files import read_lines
from equirank.sources.workspace import CHECKPOINT_SETTING, output_folder, shared_folder
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_same_rows, session_settings, collect_tuples


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path):
    lines = [str(number) if number % 3 else "" for number in range(2000)]
    (tmp_path / "a+b 1.csv").write_text("\n".join(lines[:1500]) + "\n")
    (tmp_path / "a+b!.csv").write_text("\n".join(lines[1500:]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        numbered_lines = collect_tuples(
            read_lines(spark, tmp_path), "file_name", "line_no"
        )
    assert [text for _, _, text in numbered_lines] == lines
    assert len({row[:2] for row in numbered_lines}) == len(lines)


def test_backtest_from_score_files_matches_backtest_from_table(spark, odd, tmp_path):
    for file_name, _, text in make_edge_case_tables()["score_lines"]:
        with open(tmp_path / file_name, "a", newline="") as file:
            file.write(text + "\n")
    from_files_df = backtests.backtest_score_files(spark, odd, score_files=tmp_path)
    assert_same_rows(from_files_df, backtests.backtest_score_files(spark, odd))


def test_version_file_is_never_overwritten(spark, tmp_path):
    files.write_json(spark, tmp_path / "1.json", "first", overwrite=False)
    with pytest.raises(Exception, match="already exists"):
        files.write_json(spark, tmp_path / "1.json", "second", overwrite=False)
    assert files.read_json(spark, tmp_path / "1.json") == "first"
    assert files.list_names(spark, tmp_path) == ["1.json"]


def test_default_outputs_go_to_the_configured_shared_folder(spark):
    output_dirs = {output_folder(spark, None, "job") for _ in range(2)}
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert len(output_dirs) == 2 and all(
        path.startswith(shared_dir) for path in output_dirs
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_command_line_passes_options_and_writes_the_result(spark, sample, tmp_path):
    cli.main(
        [
            "leg_size_sweep",
            sample,
            "--leg-sizes",
            "2",
            "3",
            "--result-dir",
            f"{tmp_path}/out",
        ]
    )
    assert set(pq.read_table(tmp_path / "out")["leg_size"].to_pylist()) == {2, 3}


def test_every_job_has_help(capsys):
    for arguments in [[], *[[name] for name in cli.JOBS]]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*arguments, "--help"])
    assert "--hyperparameters JSON" in capsys.readouterr().out
