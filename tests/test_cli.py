"""Tests for the command-line interface."""

import pytest

from starloom.catalog import JOBS
from starloom.cli import main
from starloom.model.operational import PRODUCT, STORE
from tests.support.compare import collect_sorted_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_help_shows_defaults(capsys):
    with pytest.raises(SystemExit):
        main(["email_pattern_counts", "--help"])
    assert "%_UPD" in capsys.readouterr().out


def test_passes_options_to_job_and_writes_result(spark, odd_dir, warehouse, tmp_path):
    job_args = ["--batch-id", "3", "--tables", "product", "retail_store"]
    path_args = ["--warehouse-dir", warehouse.folder, "--output", f"{tmp_path}/result"]
    main(["extract_stage_batch", odd_dir, *job_args, *path_args])
    result_df = spark.read.parquet(f"{tmp_path}/result").select(
        "source_table", "batch_id"
    )
    assert collect_sorted_rows(result_df.distinct()) == [
        ("product", 3),
        ("retail_store", 3),
    ]
    assert warehouse.stage.batch_ids([PRODUCT, STORE]) == [3]


def test_previews_result_when_output_is_omitted(spark, odd_dir, capsys):
    main(["stock_ageing", odd_dir, "--report-date", "2024-06-01"])
    assert "remaining_units" in capsys.readouterr().out


def test_unknown_table_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["extract_stage_batch", "anywhere", "--tables", "nope"])
    assert "nope is none of" in capsys.readouterr().err
