"""kassa: business analytics jobs on Spark DataFrames.

Every operator is a plain function from DataFrames to a DataFrame, planned by
Catalyst.  Sub-packages:

- ``sources``: readers and writers (delimited folders, workbooks, the attempts
  feed, insert-if-absent tables, partitioned report folders).
- ``functions``: column expressions (dates, keys, payload decoding, exact
  rounding, distribution functions for p-values).
- ``operators``: reusable distributed building blocks (bucketed prefix sums,
  mid-ranks, exact quantiles, histograms, profiles, statistical tests).
- ``plans``: the business jobs (lesson ledger, cohorts, retail, promotion
  test, invoice reconciliation, attempts ETL, outlets, contacts, synthetic
  orders).
- ``streaming``: the incremental attempts load as a Structured Streaming job.
"""

__all__ = ["session"]
