"""candlewick: market time-series analytics on Spark.

Raw price, on-chain, sentiment and macro feeds become daily tables; technical
indicators (moving averages, exponential averages, MACD, RSI, Bollinger bands,
weekly averages, dominance ratios) are computed across many assets at once and
combined into bullish or bearish signals and a daily report.

Every operator is a ``DataFrame -> DataFrame`` function that adds columns or
reshapes rows; the jobs in :mod:`candlewick.plans` compose them over the stored
tables and write their results through :mod:`candlewick.sinks`.
"""

__version__ = "0.1.0"
