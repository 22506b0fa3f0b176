"""tapeline: Spark-native analytics for trade logs and economic-calendar events.

The package cleans raw trade fills and calendar feeds, attaches the latest
calendar release to each trade, derives rolling and calendar features,
validates boosted-tree PnL models by walking forward in time, and computes
trading metrics such as Sharpe ratio, drawdown and equity curves.  Every
operator is a function from DataFrame to DataFrame built on the DataFrame API,
so Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
