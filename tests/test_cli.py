"""The command line runs the stages in the current session."""

from paylake.__main__ import main


def test_generate_etl_and_analytics(spark, scratch, capsys):
    assert main(["generate", "--rows", "800", "--seed", "5", "--out", f"{scratch}/raw"]) == 0
    assert main(["etl", "--raw", f"{scratch}/raw", "--out", f"{scratch}/processed"]) == 0
    assert main(["analytics", "--processed", f"{scratch}/processed", "--out", f"{scratch}/analytics"]) == 0
    out = capsys.readouterr().out
    assert "rows after deduplicated: 800" in out
    assert spark.read.parquet(f"{scratch}/analytics/time_summary").count() > 0
    assert spark.read.parquet(f"{scratch}/analytics/customer_summary").count() <= 1000
