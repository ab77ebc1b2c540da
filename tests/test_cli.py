from __future__ import annotations

from pathlib import Path

import pytest

from modelyard.cli import discover_jobs, main
from modelyard.sources.stored import StoredTable
from tests.support import collect_sorted_tuples


def test_every_job_is_listed_in_help_and_readme(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    usage = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in discover_jobs()
        if name not in usage or f"`{name}`" not in readme
    ] == []


def test_paths_and_options_are_passed_to_job(spark, tiny_dir, out):
    registry = f"model_registry={tiny_dir}/model_registry.parquet"
    assert (
        main(
            [
                "embed_synthetic_corpus",
                "--input",
                registry,
                "--n-rows",
                "3",
                "--out",
                out,
            ]
        )
        == 0
    )
    stored = StoredTable(spark, f"{out}/embeddings").read()
    assert collect_sorted_tuples(stored.select("intent")) == [("0",), ("1",), ("2",)]


def test_training_uses_config_file(spark, tiny_dir, tmp_path, out):
    (tmp_path / "run.toml").write_text("epochs = 2\nbatch_size = 64")
    options = [
        "--data",
        tiny_dir,
        "--config",
        str(tmp_path / "run.toml"),
        "--result",
        out,
    ]
    assert main(["train_essay_scorer_keep_best", *options]) == 0
    assert collect_sorted_tuples(StoredTable(spark, out).read().select("epoch")) == [
        (0,),
        (1,),
    ]


def test_failed_check_returns_nonzero_exit_code(spark, awkward_dir):
    assert main(["compare_backend_outputs", "--data", awkward_dir]) == 1


def test_missing_input_path_error_names_the_table(spark):
    with pytest.raises(SystemExit, match="essays=PATH"):
        main(["check_essay_scores"])


def test_key_value_options_are_passed_to_job(spark, tiny_dir):
    with pytest.raises(LookupError, match="'a=b' has no version 3"):
        main(["checkout_dataset_versions", "--data", tiny_dir, "--versions", "a=b=3"])
