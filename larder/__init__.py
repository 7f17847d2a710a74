"""larder: batch warehouse loading on Spark.

Lands database extracts and delimited files with lineage columns, validates
rows against declarative rules (rejects keep a reason), stages clean data,
maintains slowly changing dimensions (types 1 and 2) with stable surrogate
keys, audits every load and reports sales KPIs.  Everything is expressed as
DataFrame operations on built-in Spark functions.
"""

__all__ = ["session"]
