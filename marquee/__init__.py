"""marquee: a PySpark engine for box-office revenue pipelines.

It turns daily revenue files into a reconciled dimensional model: validated
ingestion with change-aware upserts, deterministic movie keys, budgeted metadata
enrichment with fallback lookups and retry state, a star schema, revenue
reports and data-quality reconciliation across layers.

Every operator is a function from DataFrames to DataFrames built from native
Spark expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
