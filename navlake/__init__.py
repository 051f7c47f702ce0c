"""navlake: fund-holdings analytics on Spark.

Landed portfolio filings, fund listings, identifier lookups and filing
ledgers go in; typed, enriched and versioned tables and published documents
come out.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's own relational operators, so Catalyst plans and distributes the work.
"""

__all__ = ["session", "tables", "jobs"]
