"""gavel: auction-marketplace analytics on Apache Spark.

Raw, append-only logs of an online auction site (accounts, listings, bids,
payment and shipping confirmations, feedback, reports, sign-ups and logins)
go in; auction results, orders, shipments, ratings and marketplace reports
come out, computed for every item at once with Spark DataFrames, and as
Structured Streaming jobs for the live forms.

Layout:
  sources    typed table reads, ingestion, schemas
  functions  column helpers (UTC calendar, digests, text folding)
  operators  the DataFrame operators, one module per domain
  plans      multi-table jobs that write results (rebuild, closing runs,
             incremental state, snapshots)
  streaming  Structured Streaming forms of the live rules
"""

from gavel.settings import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
