"""Tests for the corpus report CLI subcommands."""

import subprocess
import sys
from pathlib import Path

from shelfmatch import cli
from shelfmatch.llm.queries import reports
from shelfmatch.sources.versioned import load_table
from tests.llm.corpora import load_sample_rows


def test_help_lists_all_reports():
    command = [sys.executable, "-m", "shelfmatch.llm", "--help"]
    help_text = subprocess.check_output(
        command, cwd=Path(cli.__file__).parents[1], text=True
    )
    assert len(reports()) == 13 and reports().keys() <= set(help_text.split())


def test_saved_report_contains_all_rows(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    cli.main(
        ["license_findings", str(data_dir), "--save-to", str(tmp_path)],
        spark,
        reports(),
    )
    assert load_table(spark, str(tmp_path)).count() == len(load_sample_rows(data_dir))
