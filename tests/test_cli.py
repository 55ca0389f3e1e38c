"""The command line runs the jobs end to end."""

import os

from compare import data_dir
from epitally.__main__ import main


def test_report_and_snapshot_commands(spark, tmp_path, capsys):
    assert main(["report", "--tables", data_dir("sf0.001"), "--profile", "shelter", "--month", "2024-03"]) == 0
    assert "active_rows" in capsys.readouterr().out
    out = str(tmp_path / "snap")
    assert main(["snapshot", "--tables", data_dir("sf0.001"), "--profile", "composition", "--month", "2024-03",
                 "--out", out]) == 0
    assert any(f.endswith(".csv") for f in os.listdir(os.path.join(out, "snapshot")))
    series_out = str(tmp_path / "series")
    assert main(["series", "--tables", data_dir("sf0.001"), "--first", "2024-01", "--last", "2024-03",
                 "--out", series_out]) == 0
    assert spark.read.option("header", True).csv(series_out).count() == 3


def test_validate_writes_problems_and_rejects_bad_months(spark, tmp_path):
    out = str(tmp_path / "problems")
    assert main(["validate", "--tables", data_dir("sf0.001"), "--ruleset", "shelter", "--out", out]) == 0
    problems = {r["problem"] for r in spark.read.option("header", True).csv(out).collect()}
    assert problems <= {"null_client_id", "unknown_program", "null_start", "end_before_start"} and problems
    try:
        main(["report", "--tables", data_dir("sf0.001"), "--month", "2024-13"])
    except SystemExit as exc:
        assert exc.code == 2
    else:
        raise AssertionError("a month of 13 must be rejected")
