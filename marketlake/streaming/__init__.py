"""Structured Streaming loads: the keyed bronze/silver load and the dimension upsert."""

from marketlake.streaming.dimension import start_dimension_upsert
from marketlake.streaming.feed import start_feed_load

__all__ = ["start_dimension_upsert", "start_feed_load"]
