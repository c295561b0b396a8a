"""Test CSV inputs, raw delivery ingestion, saved tables and scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from agelens.operators.small_tables import create_small_table
from agelens.plans import features, ingestion
from agelens.sources.deliveries import LINE_ID_STRIDE, read_delivery_lines
from agelens.sources.inputs import Inputs
from agelens.sources.saved_tables import read_csv_table, save_and_reload
from agelens.sources.schemas import BIGINT, EXPORTS, build_schema
from agelens.workspace import ScratchTable, materialize, new_scratch_folder
from tests.comparison import assert_same_rows, run_reference_query
from tests.tables import (
    EDGE_CASE_TEXTS,
    UNEXPORTABLE_TEXTS,
    csv_line,
    edge_case_tables,
    read_csv_folder,
    read_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def exported(tmp_path_factory):
    """Write the same tables as headerless CSV and as Parquet, and return both directories."""
    tables = edge_case_tables(EDGE_CASE_TEXTS)
    csv_dir = tmp_path_factory.mktemp("exports")
    for export in EXPORTS:
        (csv_dir / f"{export}.csv").write_text(
            "".join(f"{csv_line(row)}\r\n" for row in tables[export]), "utf-8"
        )
    return str(csv_dir), write_tables(tmp_path_factory.mktemp("typed"), **tables)


@pytest.mark.parametrize(
    "job", [features.feature_matrix, features.app_audience_profile]
)
def test_jobs_accept_headerless_csv(spark, exported, job):
    csv_dir, parquet_dir = exported
    assert_same_rows(
        job(spark, csv_dir), run_reference_query(parquet_dir, job.__name__)
    )


def test_malformed_input_error_includes_line(spark, tmp_path):
    # Synthetic data with a deliberately malformed second line.
    (tmp_path / "age_train.csv").write_text("1,2\n2,old\n")
    with pytest.raises(Exception, match=r"Unreadable line \(bad_value\).*2,old"):
        Inputs(spark, tmp_path).labelled.collect()


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="age_test.csv"):
        Inputs(spark, tmp_path).unlabelled.collect()


def test_line_numbers_are_independent_of_file_splits(spark, exported, configure):
    configure("spark.sql.files.maxPartitionBytes", 4096)
    configure("spark.sql.files.openCostInBytes", 1)
    lines_df = read_delivery_lines(spark, exported[0])
    configure("spark.sql.files.maxPartitionBytes", 3000)
    lines = sorted(lines_df.collect())
    for export in EXPORTS:
        source_lines = (
            (Path(exported[0]) / f"{export}.csv").read_bytes().decode().split("\n")[:-1]
        )
        actual = [
            (line.line_id % LINE_ID_STRIDE, line.raw_line)
            for line in lines
            if line.file_name == f"{export}.csv"
        ]
        assert actual == list(enumerate(source_lines, start=1))


def test_ingested_csv_delivery_is_usable_as_job_input(spark, exported, tmp_path):
    csv_dir, parquet_dir = exported
    ingestion.load_csv_delivery(spark, csv_dir, tmp_path)
    assert_same_rows(
        features.feature_matrix(spark, tmp_path),
        run_reference_query(parquet_dir, "feature_matrix"),
    )


def test_each_line_is_loaded_or_quarantined_exactly_once_across_reruns(
    spark, odd_dir, tmp_path
):
    ingestion.load_usage_csv(spark, odd_dir, tmp_path)
    ingestion.load_profile_csv(spark, odd_dir, tmp_path)
    ingestion.load_csv_delivery(spark, odd_dir, tmp_path)

    statuses = run_reference_query(odd_dir, "judged_lines").to_pandas()
    for export in EXPORTS:
        accepted = statuses.query(f"file_name == '{export}.csv' and status == 'ok'")
        assert len(read_rows(tmp_path, export)) == len(accepted) > 0
    reasons = dict(
        statuses.query("status not in ('ok', 'blank')")[
            ["line_id", "status"]
        ].itertuples(index=False)
    )
    rejected = [
        (*line, reasons[line[0]])
        for line in read_rows(odd_dir, "csv_lines")
        if line[0] in reasons
    ]
    assert (
        sorted(spark.read.parquet(f"{tmp_path}/quarantine").drop("export").collect())
        == rejected
    )
    assert set(reasons.values()) == {"bad_shape", "bad_value", "no_key", "repeated_key"}


def test_saved_table_round_trips_strings_numbers_and_nulls(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *UNEXPORTABLE_TEXTS,
        None,
        '"',
        '""',
        "\\",
        '\\"',
        "a\r\nb",
        " ",
        "\t",
        "\\N",
        "x" * 9_000,
    ]
    rows = [
        (text, -(2**63) + n, [0.1 + 0.2, None, 1e-310][n % 3], text)
        for n, text in enumerate(texts)
    ]
    df = create_small_table(
        spark, rows, "first string, whole long, real double, last string"
    )
    assert (
        sorted(save_and_reload(df, str(tmp_path)).collect(), key=lambda row: row.whole)
        == rows
    )


def test_rerun_overwrites_saved_features(spark, sample_dir, odd_dir, tmp_path):
    features.user_usage_features(spark, sample_dir, tmp_path)
    users = features.user_usage_features(spark, odd_dir, tmp_path).collect()
    saved_rows = read_csv_folder(tmp_path / "user_usage_features")
    assert sorted(int(row["uid"]) for row in saved_rows) == sorted(
        user.uid for user in users
    )


def test_rejects_saved_table_with_mismatched_header(spark, tmp_path):
    save_and_reload(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_table(spark, str(tmp_path), build_schema(uid=BIGINT)).collect()


def test_scratch_table_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    retained_df = materialize(spark.range(3), "kept")
    with ScratchTable(spark.range(3), "passing") as scratch_df:
        part_file = Path(scratch_df.inputFiles()[0].removeprefix("file://"))
        assert part_file.exists() and part_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not part_file.parent.exists() and retained_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(mock_spark, "matrix")


def test_export_load_reads_only_its_file_and_delivery_load_scans_once(
    spark, odd_dir, tmp_path, written_tables
):
    def get_input_file_names() -> list[str]:
        return [Path(file).name for df in written_tables for file in df.inputFiles()]

    # Synthetic data with one valid line per export.
    (tmp_path / "user_basic_info.csv").write_text("1" + "," * 12)
    (tmp_path / "user_app_usage.csv").write_text("1,a,2,3,2024-03-11")
    assert ingestion.load_profile_csv(spark, tmp_path).count() == 1
    assert [name for name in get_input_file_names() if name.endswith(".csv")] == [
        "user_basic_info.csv"
    ]
    written_tables.append(ingestion.load_csv_delivery(spark, odd_dir))
    assert get_input_file_names().count("csv_lines.parquet") == 1
