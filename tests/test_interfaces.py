"""Test the CLI and the MLlib pipeline stages."""

import pytest

from shelfmatch import cli
from shelfmatch.operators.cleaning import CleaningMode
from shelfmatch.sources.versioned import load_table


def test_cli_runs_job_with_options(spark, tiny, tmp_path, capsys):
    cli.main(
        ["top_titles", tiny.path, "--limit", "2", "--save-to", str(tmp_path)], spark
    )
    assert "echo" in capsys.readouterr().out
    assert load_table(spark, str(tmp_path)).count() == 2


def test_cli_rejects_invalid_choice():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["clean_csv", "data", "in.csv", "--mode", "eda"])
