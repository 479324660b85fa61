"""Metadata-driven bronze / silver / gold loading on Apache Spark.

The library is a set of DataFrame-to-DataFrame operators (``ledgerline.operators``),
sources that turn load specs and landing zones into DataFrames (``ledgerline.sources``),
column expressions (``ledgerline.functions``), runnable jobs and reports over a folder
of tables (``ledgerline.plans``) and Structured Streaming jobs (``ledgerline.streaming``).

Nothing creates a Spark session on import.
"""

__version__ = "0.1.0"
