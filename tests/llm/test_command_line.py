"""Tests for running the training-data jobs from the CLI."""

import pytest

from starloom.cli import main
from starloom.llm.__main__ import JOBS_BY_AREA


def test_identical_snapshots_have_similarity_of_one(spark, sample_dir, tmp_path):
    options = ["--earlier-dir", sample_dir, "--output", f"{tmp_path}/result"]
    main(["changed_paragraphs", sample_dir, *options], JOBS_BY_AREA)
    assert spark.read.parquet(f"{tmp_path}/result").groupBy().min(
        "likeness"
    ).first() == (1,)


def test_option_without_default_is_required(capsys):
    with pytest.raises(SystemExit):
        main(["changed_paragraphs", "anywhere"], JOBS_BY_AREA)
    assert "--earlier-dir" in capsys.readouterr().err
