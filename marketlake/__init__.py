"""marketlake: incremental daily stock bars and their analytics on Apache Spark.

Vendor deliveries are staged (landing), appended to a raw history (bronze), validated
into a keyed history (silver), joined to an instrument dimension and summarised by the
gold analytics. Every transform is a ``DataFrame -> DataFrame`` function; only
``marketlake.plans`` and ``marketlake.streaming`` write tables.
"""

__version__ = "0.1.0"
