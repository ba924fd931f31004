"""Tests for the corpus jobs CLI."""

import pytest

from ebbline.llm import __main__ as command_line


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert {job.__name__ for job in command_line.COMMANDS} <= {
        *capsys.readouterr().out.split()
    }


def test_job_result_is_printed_and_saved(
    spark, make_corpus, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    data_dir = make_corpus(documents=[(1, "Under the Apache Licence")])
    command_line.main(["license_findings", data_dir, "--save", f"{tmp_path}/found"])
    assert "apache" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/found").first().labels == "apache"
