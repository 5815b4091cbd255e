"""parity: source-to-target data reconciliation on Spark.

Name two tables, pair their columns, pick checks (counts, sums, extremes,
distinct and duplicate counts, null, length, pattern, type and checksum
checks, plus row-by-row comparison) and get one DataFrame of verdicts.
Every check is a Spark SQL expression; one aggregate scan per side covers
all aggregate checks of a run.
"""

__version__ = "0.1.0"
