"""Case surveillance analytics on Spark.

Clean raw case notifications into a star schema, build weekly and monthly
series with lag, seasonal and climate features, compare and backtest
forecasts, and turn the results into decision tables: endemic channels,
regional risk rankings and projections. Every capability is a function from
DataFrames to DataFrames, so one series or many share one code path.
"""

__version__ = "0.1.0"
