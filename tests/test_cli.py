from loadwright.__main__ import main


def test_cli_writes_a_result(spark, sf001, tmp_path, capsys):
    out = str(tmp_path / "status")
    assert main(["run_status_report", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["--list"]) == 0
    assert "run_status_report" in capsys.readouterr().out
