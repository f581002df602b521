"""Panel time-series analytics for daily stock bars and company news on Spark.

The library turns landed bar deliveries and news fetches into clean tables, builds
lagged, rolling and exponentially weighted features per symbol with Spark window
operators, trains and scores tree ensembles on the whole panel with MLlib, and rolls
classified headlines up into a weighted sentiment verdict per symbol.
"""

__all__ = ["session"]
