"""The command line runs the daily job and refuses a second run on the same day."""

import tempfile

from cohortcast.__main__ import main


def test_daily_then_refused(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    first = main(["daily", "--tables", sf0001, "--out", out, "--as-of", "2024-03-31 05:16:00"])
    assert first["ran"] and first["steps"][-1] == "ledger" and first["endpoints"] > 0
    again = main(["daily", "--tables", sf0001, "--out", out, "--as-of", "2024-03-31 09:00:00"])
    assert not again["ran"]


def test_audience_and_backfill(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    one = main(["audience", "--tables", sf0001, "--out", out, "--run-date", "2024-02-06"])
    many = main(["backfill", "--tables", sf0001, "--out", out, "--first", "2024-02-05", "--last", "2024-02-07"])
    assert 0 < one["rows"] < many["rows"]
