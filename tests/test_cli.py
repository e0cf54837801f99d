"""Test the command-line interface."""

import pytest

from coaudience import cli
from coaudience.plans import JOBS
from tests.helpers import rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_passes_options_to_job_and_saves_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "sweep")
    cli.main(
        [
            "overlap_by_threshold",
            small_dir,
            "--thresholds",
            "2",
            "5",
            "--save",
            output_path,
        ]
    )
    assert sorted(row[0] for row in rows(spark.read.parquet(output_path))) == [2, 5]


def test_export_job_requires_output_path(small_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["overlap_to_csv", small_dir])
    assert "required: --output-path" in capsys.readouterr().err


def test_prints_result_without_save_path(spark, small_dir, capsys):
    cli.main(["top_communities", small_dir, "--top-n", "2"])
    assert "size_rank" in capsys.readouterr().out
