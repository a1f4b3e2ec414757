"""The command-line runner: one job printed, one written, and the report."""

from __future__ import annotations

import os
import tempfile

from filmlytics.__main__ import main


def test_show_write_and_report(spark, data_root, capsys):
    tables = os.path.join(data_root, "sf0.001")
    assert main(["films_by_year", tables, "--show", "2", "--keep-settings"]) == 0
    assert "n_films" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "profit")
    assert main(["film_profit", tables, "--output", out, "--keep-settings"]) == 0
    assert spark.read.parquet(out).columns == ["film_id", "film", "budget_usd", "gross", "profit", "position"]
    report = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "report")
    assert main(["report", tables, "--output", report, "--keep-settings"]) == 0
    printed = capsys.readouterr().out
    assert "films_by_country\t" in printed and os.path.isdir(os.path.join(report, "effective_films"))
