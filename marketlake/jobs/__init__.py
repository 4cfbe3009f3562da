"""Runnable jobs: each takes ``(spark, data_dir)``, reads the tables under ``data_dir``
(``bar_feed``, ``fetch_runs``, ``wide_extracts``, ``ticker_profiles``) and returns the
result DataFrame. Jobs that stand for a load step write their tables under a fresh
folder of the session's checkpoint directory and return what they wrote.
"""
