"""Signal rules, votes and report text as column expressions.

Each rule scores any row of any series, so scoring a whole panel is a
projection: no shuffle, no collect. Comparisons are strict and a comparison
with null is false, which sends missing values to the BEARISH branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import fmt_fixed, fmt_money, fmt_whole

RULE = "=" * 80

# The six signal families of the report, in report order, with their titles.
FAMILIES = (
    ("sma_signal", "Moving Averages"),
    ("ema_signal", "Exponential Moving Averages"),
    ("rsi_signal", "RSI"),
    ("macd_signal", "MACD"),
    ("bollinger_signal", "Bollinger Bands"),
    ("volume_signal", "Volume"),
)

# Overall sentiment by bullish percentage: the first threshold reached wins.
SENTIMENT_THRESHOLDS = (
    (70, "STRONGLY BULLISH"),
    (60, "BULLISH"),
    (40, "NEUTRAL"),
    (30, "BEARISH"),
)
SENTIMENT_FLOOR = "STRONGLY BEARISH"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _label(cond: Column, up: str, down: str) -> Column:
    return F.when(cond, F.lit(f"BULLISH ({up})")).otherwise(F.lit(f"BEARISH ({down})"))


def sma_signal(price="price") -> Column:
    return F.concat_ws("; ", *[
        _label(_c(price) > F.col(f"sma_{n}"), f"above SMA-{n}", f"below SMA-{n}") for n in (10, 20, 50)
    ])


def ema_signal(price="price") -> Column:
    return F.concat_ws(
        "; ",
        _label(_c(price) > F.col("ema_20"), "above EMA-20", "below EMA-20"),
        _label(F.col("ema_12") > F.col("ema_26"), "EMA-12 > EMA-26", "EMA-12 < EMA-26"),
    )


def rsi_signal(rsi="rsi_14") -> Column:
    r = _c(rsi)
    return (
        F.when(r > 70, F.lit("BEARISH (Overbought)"))
        .when(r < 30, F.lit("BULLISH (Oversold)"))
        .when(r > 50, F.lit("BULLISH (Above midline)"))
        .otherwise(F.lit("BEARISH (Below midline)"))
    )


def macd_signal() -> Column:
    return F.concat_ws(
        "; ",
        _label(F.col("macd_line") > F.col("signal_line"), "MACD above signal", "MACD below signal"),
        _label(F.col("histogram") > 0, "Positive histogram", "Negative histogram"),
    )


def bollinger_signal(percent_b="percent_b") -> Column:
    b = _c(percent_b)
    return (
        F.when(b > 0.8, F.lit("BEARISH (Near upper band - overbought)"))
        .when(b < 0.2, F.lit("BULLISH (Near lower band - oversold)"))
        .when(b > 0.5, F.lit("BULLISH (Above middle band)"))
        .otherwise(F.lit("BEARISH (Below middle band)"))
    )


def volume_signal(volume="total_volume", average="volume_avg_7") -> Column:
    return _label(_c(volume) > _c(average), "Above average volume", "Below average volume")


def with_signals(panel: DataFrame) -> DataFrame:
    """Add the six family labels to every panel row (needs ``volume_avg_7``)."""
    return panel.withColumns({
        "sma_signal": sma_signal(),
        "ema_signal": ema_signal(),
        "rsi_signal": rsi_signal(),
        "macd_signal": macd_signal(),
        "bollinger_signal": bollinger_signal(),
        "volume_signal": volume_signal(),
    })


def sentiment(pct: Column | str) -> Column:
    p = _c(pct)
    expr = None
    for threshold, name in SENTIMENT_THRESHOLDS:
        expr = F.when(p >= threshold, F.lit(name)) if expr is None else expr.when(p >= threshold, F.lit(name))
    return expr.otherwise(F.lit(SENTIMENT_FLOOR))


def with_votes(signals: DataFrame) -> DataFrame:
    """Count families with any bullish and any bearish label (a mixed family counts twice)."""
    bull = sum(F.col(c).contains("BULLISH").cast("int") for c, _ in FAMILIES)
    bear = sum(F.col(c).contains("BEARISH").cast("int") for c, _ in FAMILIES)
    out = signals.withColumns({"bullish": bull, "bearish": bear})
    out = out.withColumn(
        "bullish_pct",
        F.when((F.col("bullish") + F.col("bearish")) > 0, 100.0 * F.col("bullish") / (F.col("bullish") + F.col("bearish"))).otherwise(F.lit(0.0)),
    )
    return out.withColumn("sentiment", sentiment("bullish_pct"))


def with_interpretations(signals: DataFrame) -> DataFrame:
    """Add the formatted values shown next to each family in the report."""
    return signals.withColumns({
        "sma_values": F.concat(
            F.lit("SMA-10: "), fmt_money("sma_10"), F.lit(", SMA-20: "), fmt_money("sma_20"),
            F.lit(", SMA-50: "), fmt_money("sma_50"),
        ),
        "ema_values": F.concat(
            F.lit("EMA-12: "), fmt_money("ema_12"), F.lit(", EMA-26: "), fmt_money("ema_26"),
            F.lit(", EMA-20: "), fmt_money("ema_20"),
        ),
        "rsi_values": F.concat(F.lit("RSI-14: "), fmt_fixed("rsi_14", 1)),
        "macd_values": F.concat(
            F.lit("MACD: "), fmt_fixed("macd_line", 2), F.lit(", Signal: "), fmt_fixed("signal_line", 2),
            F.lit(", Histogram: "), fmt_fixed("histogram", 2),
        ),
        "bollinger_values": F.concat(
            F.lit("Upper: "), fmt_money("upper_band"), F.lit(", Lower: "), fmt_money("lower_band"),
            F.lit(", Position: "), fmt_fixed("percent_b", 2),
        ),
        "volume_values": F.concat(
            F.lit("Current: "), fmt_whole("total_volume"), F.lit(", 7-day avg: "), fmt_whole("volume_avg_7"),
        ),
        "summary": F.concat(
            F.lit("Technical analysis shows "), F.col("bullish").cast("string"), F.lit(" bullish and "),
            F.col("bearish").cast("string"), F.lit(" bearish signals ("), fmt_fixed("bullish_pct", 0),
            F.lit("% bullish). Overall sentiment: "), F.col("sentiment"),
        ),
    })


def _family_blocks() -> list[Column]:
    blocks = []
    for signal_col, title in FAMILIES:
        values_col = signal_col.replace("_signal", "_values")
        blocks.append(F.concat(
            F.lit(f"\n{title.upper()}:\n  Values: "), F.col(values_col), F.lit("\n  Signal: "), F.col(signal_col),
        ))
    return blocks


def report_text(title: Column) -> Column:
    """The console form of the report for one analysed row."""
    return F.concat_ws(
        "\n",
        F.concat(title, F.lit(" Technical Analysis Report")),
        F.concat(F.lit("Date: "), F.date_format("date", "yyyy-MM-dd")),
        F.concat(F.lit("Current Price: "), fmt_money("price")),
        F.lit(RULE),
        *_family_blocks(),
        F.concat(F.lit("\n"), F.lit(RULE)),
        F.concat(F.lit("SUMMARY: "), F.col("summary")),
        F.lit(RULE),
    )


def report_log_entry(title: Column, run_time: Column) -> Column:
    """The log form: doubled rules, the run time and the latest closing date and price."""
    return F.concat_ws(
        "\n",
        F.lit(RULE),
        F.lit(RULE),
        F.concat(title, F.lit(" Technical Analysis Report")),
        F.concat(F.lit("Analysis Date: "), run_time),
        F.concat(F.lit("Latest Closing Date: "), F.date_format("date", "yyyy-MM-dd")),
        F.concat(F.lit("Last Closing Price: "), fmt_money("price")),
        F.lit(RULE),
        *_family_blocks(),
        F.concat(F.lit("\n"), F.lit(RULE)),
        F.concat(F.lit("SUMMARY: "), F.col("summary")),
        F.lit(RULE),
        F.lit(RULE),
    )


def analysis_record() -> Column:
    """The analysis of one row as an ordered array of ``(name, interpretation, signal)``.

    Needs the columns added by :func:`with_signals`, :func:`with_votes` and
    :func:`with_interpretations`; order follows the report.
    """
    return F.array(*[
        F.struct(
            F.lit(title).alias("name"),
            F.col(signal_col.replace("_signal", "_values")).alias("interpretation"),
            F.col(signal_col).alias("signal"),
        )
        for signal_col, title in FAMILIES
    ])
