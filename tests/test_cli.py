import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import agelens
from agelens.cli import JOBS, build_parser
from tests.comparison import assert_same_rows, run_reference_query
from tests.tables import read_csv_folder

ROOT = Path(agelens.__file__).parents[1]


def test_readme_lists_every_job():
    readme = (ROOT / "README.md").read_text("utf-8")
    assert [job for job in JOBS if f"`{job}`" not in readme] == []


def test_options_use_types_and_defaults_from_job_signature():
    parsed = build_parser().parse_args(
        ["save_age_model", "data", "--model-dir", "model", "--round-limit", "30"]
    )
    assert (parsed.model_dir, parsed.round_limit, parsed.preset) == (
        "model",
        30,
        "plain",
    )


def test_command_writes_results_and_cleans_up_temp_files(
    odd_dir, tmp_path, monkeypatch
):
    checkpoint_dir = tmp_path / "shared"
    (checkpoint_dir / "another-run").mkdir(parents=True)
    monkeypatch.setenv(
        "PYSPARK_SUBMIT_ARGS",
        f"--conf spark.checkpoint.dir={checkpoint_dir} pyspark-shell",
    )
    options = [
        "--result-dir",
        tmp_path / "results",
        "--output",
        tmp_path / "output",
        "--local-cores",
        "2",
    ]
    command = [sys.executable, "-m", "agelens", "feature_matrix", odd_dir, *options]
    subprocess.run(command, cwd=ROOT, check=True, timeout=300)

    saved = read_csv_folder(tmp_path / "results" / "user_usage_features")
    assert_same_rows(
        pq.read_table(tmp_path / "output"),
        run_reference_query(odd_dir, "feature_matrix"),
    )
    assert len(saved) == len(run_reference_query(odd_dir, "user_usage_features"))
    assert (checkpoint_dir / "another-run").exists() and not list(
        checkpoint_dir.glob("agelens-*")
    )
