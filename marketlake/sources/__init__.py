"""Readers for the vendor deliveries, with declared schemas (no inference)."""

from marketlake.sources.vendor import (
    read_bar_feed,
    read_bars,
    read_fetch_runs,
    read_ticker_profiles,
    table_path,
)
from marketlake.sources.wide import (
    read_wide_extracts,
    reshape_wide_bars,
    symbol_suffix,
    wide_extract_audit,
)

__all__ = [
    "read_bar_feed",
    "read_bars",
    "read_fetch_runs",
    "read_ticker_profiles",
    "read_wide_extracts",
    "reshape_wide_bars",
    "symbol_suffix",
    "table_path",
    "wide_extract_audit",
]
