"""The command line lists queries and writes a query's result."""

from __future__ import annotations

from paylake.__main__ import main, query_names

from .conftest import data_dir


def test_list_and_query_to_parquet(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == query_names() and "kpi_summary" in listed and "warehouse" not in listed
    out = str(tmp_path / "kyc")
    assert main(["query", "customers_by_kyc", "--raw", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
