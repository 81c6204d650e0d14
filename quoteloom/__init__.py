"""quoteloom: market-microstructure research as Spark DataFrame jobs.

Feeds of best quotes, trades and depth updates are decoded into partitioned
tick tables, resampled onto sub-second grids, turned into spread, imbalance,
microprice and order-flow features with forward labels, and evaluated as
taker and maker trading rules under purged cross-validation.

Every operator is a function from DataFrames to DataFrames, keyed by the
series columns ``exchange`` and ``symbol`` so that many instruments and long
histories run in one plan.
"""

SERIES = ("exchange", "symbol")

__all__ = ["SERIES"]
