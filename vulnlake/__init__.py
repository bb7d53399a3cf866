"""Medallion analytics for a vulnerability-advisory feed, built on Spark.

The package turns landed advisory documents into bronze, silver and gold
tables and answers dashboard, exploration, enrichment and data-quality
questions over them. Every job is a DataFrame plan; nothing is collected to
the Spark driver except bounded results (top-k reports, single-row metrics).

Layout:
    sources     readers for the landed tables and raw JSON landing folders
    functions   column expressions (timestamp parsing, CVSS decoding, ...)
    operators   reusable DataFrame operators (latest-by, dense keys,
                keyed sequences, loads, quality checks, graph components)
    plans       the jobs, one function per published query
    streaming   Structured Streaming versions of the incremental jobs
"""

__all__ = ["DEFAULT_AS_OF"]

from vulnlake.session import DEFAULT_AS_OF
