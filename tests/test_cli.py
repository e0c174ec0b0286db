"""The command-line job runner lists jobs and writes a job's result."""

from __future__ import annotations

from civicdata import __main__ as cli


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "paid_slips" in names and "iss_audit" in names and len(names) == len(set(names))


def test_runs_a_job_with_keyword_options(spark, small, scratch_dir):
    out = f"{scratch_dir}/iss"
    assert cli.main(["iss_audit", small, "--status", "45", "--town", "6291", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_options_take_the_type_of_their_default():
    assert cli.typed(cli.jobs()["film_audience_forecast"], "horizon", "14") == 14
    assert cli.typed(cli.jobs()["paid_slips"], "town", "0427") == "0427"
