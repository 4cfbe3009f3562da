"""The table store and the command-line entry."""

import datetime as dt


def test_command_line_lists_every_job():
    from marketlake.__main__ import available_jobs

    jobs = available_jobs()
    for name in ("daily_returns", "correlation", "load_silver_by_key", "validate_bars", "wide_extract_audit"):
        assert name in jobs
    assert "most_traded_tickers" not in jobs


def test_command_line_writes_a_job_result(spark, data_root, tmp_path):
    import os

    from marketlake.__main__ import main

    out = str(tmp_path / "recent")
    main(["recent_returns", os.path.join(data_root, "sf0.001"), "--output", out, "--param", "n=3"])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 3 and len({r.ticker for r in rows}) == 1
