"""The command line lists the queries and runs one into a new folder."""

import os

from batchlens.__main__ import main


def test_list_and_run(spark, test_data_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "bigram_report" in listed and "ingest_access_log" in listed
    out = str(tmp_path / "total")
    assert main(["run", "bigram_total", "--tables", os.path.join(test_data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).first().occurrences > 0
