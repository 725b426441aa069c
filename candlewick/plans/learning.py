"""Next-day price direction from the indicator panel, learned with Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.windows import following
from candlewick.plans.indicators import indicators, series
from candlewick.session import resolve_as_of

FEATURES = (
    "gap_sma_10", "gap_sma_20", "gap_sma_50", "gap_ema_12", "gap_ema_26", "gap_ema_200",
    "macd_norm", "rsi_norm", "percent_b", "band_width_norm",
)


def labelled_features(series_df: DataFrame) -> DataFrame:
    """Scale-free features of each row and whether the next closed day's price is higher."""
    full = indicators(series_df)
    p = F.col("price")
    feats = full.select(
        "asset_id", "date", "price",
        (F.try_divide(p, "sma_10") - 1).alias("gap_sma_10"), (F.try_divide(p, "sma_20") - 1).alias("gap_sma_20"),
        (F.try_divide(p, "sma_50") - 1).alias("gap_sma_50"), (F.try_divide(p, "ema_12") - 1).alias("gap_ema_12"),
        (F.try_divide(p, "ema_26") - 1).alias("gap_ema_26"), (F.try_divide(p, "ema_200") - 1).alias("gap_ema_200"),
        F.try_divide("histogram", p).alias("macd_norm"), (F.col("rsi_14") / 100).alias("rsi_norm"),
        F.col("percent_b"), F.try_divide("bb_width", "middle_band").alias("band_width_norm"),
        following("price", ["asset_id"]).alias("_next"),
    )
    feats = feats.withColumn("label", (F.col("_next") > F.col("price")).cast("double"))
    complete = F.col("_next").isNotNull() & (F.col("price") != 0)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    return feats.where(complete).drop("_next")


def direction_classifier(spark: SparkSession, root: str, as_of: str | None = None, test_days: int = 180) -> DataFrame:
    """Train on days before the last ``test_days`` and predict the held-out days.

    The split is by time, so the model never sees the period it is scored on.
    Returns one row per held-out day: probability of a rise, the prediction,
    the actual direction and whether the prediction was right.
    """
    as_of = resolve_as_of(spark, as_of)
    data = labelled_features(series(spark, root, as_of))
    cut = F.date_sub(F.lit(as_of).cast("date"), test_days)
    train, test = data.where(F.col("date") < cut), data.where(F.col("date") >= cut)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "asset_id", "date",
        vector_to_array("probability")[1].alias("probability_up"),
        F.col("prediction").cast("int").alias("predicted_up"),
        F.col("label").cast("int").alias("actual_up"),
        (F.col("prediction") == F.col("label")).alias("correct"),
    )
