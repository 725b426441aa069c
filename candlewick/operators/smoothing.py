"""Exponential smoothing: recursive indicators that a window function cannot express.

``y_0 = x_0`` and ``y_t = (1 - a)·y_(t-1) + a·x_t`` with ``a = 2 / (span + 1)``,
one step per row. A window function cannot read its own previous output, so the
recursion runs in a grouped pandas kernel, one call per series with every
recursive column (all spans, MACD's signal line, RSI's averages) in one pass.

A daily series is bounded by the calendar (a century is 36,525 rows), so one
series per group is safe at any data volume. Intraday series are not bounded;
:func:`blocked_ema` splits them into time blocks and carries the state across
blocks, so no task ever holds a whole series.

Kernels are closures that import only numpy and pandas, so Python workers can
run them without this package installed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMA_SPANS = (9, 12, 20, 26, 50, 200)
RSI_SPAN = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9


def _schema_with(df: DataFrame, extra: Sequence[str]) -> T.StructType:
    fields = list(df.schema.fields) + [T.StructField(name, T.DoubleType(), True) for name in extra]
    return T.StructType(fields)


def _family_kernel(order: str, value: str, spans: Sequence[int], macd: bool, rsi: bool):
    def kernel(pdf):
        def smooth(series, span):
            return series.ewm(span=span, adjust=False).mean()

        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        x = pdf[value].astype("float64")
        for s in spans:
            pdf[f"ema_{s}"] = smooth(x, s)
        if macd:
            pdf["macd_line"] = pdf[f"ema_{MACD_FAST}"] - pdf[f"ema_{MACD_SLOW}"]
            pdf["signal_line"] = smooth(pdf["macd_line"], MACD_SIGNAL)
            pdf["histogram"] = pdf["macd_line"] - pdf["signal_line"]
        if rsi:
            change = x.diff().fillna(0.0)
            gain, loss = smooth(change.clip(lower=0), RSI_SPAN), smooth((-change).clip(lower=0), RSI_SPAN)
            # without a loss the ratio is infinite and the index 100; without a gain too it is NaN
            pdf[f"rsi_{RSI_SPAN}"] = 100.0 - 100.0 / (1.0 + gain / loss)
        return pdf

    return kernel


def ema_kernel(order: str, value: str, spans: Sequence[int]):
    """Sorts one series by ``order`` and adds its averages, for kernels that go on from them."""
    return _family_kernel(order, value, spans, macd=False, rsi=False)


def ema_family(
    series: DataFrame,
    keys: Sequence[str] = ("asset_id",),
    order: str = "date",
    value: str = "price",
    spans: Sequence[int] = EMA_SPANS,
    macd: bool = True,
    rsi: bool = True,
) -> DataFrame:
    """Add ``ema_<span>`` for each span and, optionally, MACD and RSI columns.

    Seeds at each series' first row. MACD: ``macd_line = ema_12 - ema_26``, its
    span-9 average ``signal_line`` and ``histogram``, all 0 on the first row.
    RSI: span-14 averages of gains and losses (``a = 2/15``), 100 when there is
    no loss, null when there is neither gain nor loss.
    ``series`` must have no null ``value``.
    """
    if macd and (MACD_FAST not in spans or MACD_SLOW not in spans):
        spans = tuple(spans) + tuple(s for s in (MACD_FAST, MACD_SLOW) if s not in spans)
    extra = [f"ema_{s}" for s in spans]
    if macd:
        extra += ["macd_line", "signal_line", "histogram"]
    if rsi:
        extra += [f"rsi_{RSI_SPAN}"]
    kernel = _family_kernel(order, value, spans, macd, rsi)
    out = series.groupBy(*keys).applyInPandas(kernel, schema=_schema_with(series, extra))
    if rsi:
        # the kernel marks "no RSI" with NaN; SQL semantics want null
        out = out.withColumn(f"rsi_{RSI_SPAN}", F.when(~F.isnan(f"rsi_{RSI_SPAN}"), F.col(f"rsi_{RSI_SPAN}")))
    return out


def _continue_kernel(order: str, value: str, spans: Sequence[int], names: Sequence[str]):
    """Extend stored averages: cogroup of new rows and the last stored state of a series."""

    def kernel(new, state):
        import pandas as pd

        if new.empty:
            return pd.DataFrame(columns=names, dtype="object")
        new = new.sort_values(order, kind="mergesort").reset_index(drop=True)
        x = new[value].astype("float64")
        for s in spans:
            seeded = pd.concat([state[f"ema_{s}"].astype("float64").head(1), x])
            new[f"ema_{s}"] = seeded.ewm(span=s, adjust=False).mean().to_numpy()[-len(x) :]
        return new[names]

    return kernel


def extend_ema(
    new_rows: DataFrame,
    last_state: DataFrame,
    keys: Sequence[str] = ("asset_id",),
    order: str = "date",
    value: str = "price",
    spans: Sequence[int] = EMA_SPANS,
) -> DataFrame:
    """Continue each series' averages from its last stored state over ``new_rows``.

    ``last_state`` holds one row per series with its last ``ema_<span>`` values;
    a series without state is seeded at its first new row. Only the new rows and
    one state row per series move, not the stored history.
    """
    out_schema = _schema_with(new_rows, [f"ema_{s}" for s in spans])
    kernel = _continue_kernel(order, value, list(spans), out_schema.names)
    return (
        new_rows.groupBy(*keys)
        .cogroup(last_state.groupBy(*keys))
        .applyInPandas(kernel, schema=out_schema)
    )


def _block_summary_kernel(keys, order_cols, value, alpha):
    def kernel(pdf):
        import pandas as pd

        pdf = pdf.drop_duplicates().sort_values(list(order_cols), kind="mergesort")
        x = pdf[value].astype("float64")
        end = pd.concat([pd.Series([0.0]), x]).ewm(alpha=alpha, adjust=False).mean().iloc[-1]
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row.update({"block": [pdf["block"].iloc[0]], "n": [len(x)], "first_value": [x.iloc[0]], "zero_seed_end": [end]})
        return pd.DataFrame(row)

    return kernel


def _carry_kernel(keys, alpha):
    decay = 1.0 - alpha

    def kernel(pdf):
        pdf = pdf.sort_values("block", kind="mergesort").reset_index(drop=True)
        seeds = []
        # one step per block, not per point; a series is seeded with its first value
        carry = float(pdf["first_value"].iloc[0])
        for n, end in zip(pdf["n"].tolist(), pdf["zero_seed_end"].tolist(), strict=True):
            seeds.append(carry)
            carry = decay**n * carry + end
        out = pdf[[*keys, "block"]].copy()
        out["seed"] = seeds
        return out

    return kernel


def _seeded_block_kernel(order_cols, value, alpha, names):
    def kernel(points, seed):
        import pandas as pd

        if points.empty:
            return pd.DataFrame(columns=names, dtype="object")
        points = points.drop_duplicates().sort_values(list(order_cols), kind="mergesort").reset_index(drop=True)
        seeded = pd.concat([seed["seed"], points[value].astype("float64")])
        points["ema"] = seeded.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]
        return points[names]

    return kernel


def time_blocks(points: DataFrame, keys: Sequence[str], ts: str, target_points: int, slot: int) -> DataFrame:
    """Number the time slots of each series so that a block holds about ``target_points``.

    Points are counted per slot of ``slot`` units of ``ts``, and a new block begins
    wherever the running count passes a multiple of the target. A burst of points
    thus gets blocks of its own, down to one slot each.
    """
    counts = points.groupBy(*keys, F.floor(F.col(ts) / slot).alias("slot")).count()
    earlier = Window.partitionBy(*keys).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("count").over(earlier), F.lit(0))
    return counts.select(*keys, "slot", F.floor(before / target_points).alias("block"))


def blocked_ema(
    points: DataFrame,
    span: int = 20,
    keys: Sequence[str] = ("asset_id",),
    ts: str = "ts_ms",
    value: str = "price",
    block_size: int | None = None,
    target_block_points: int = 1_000_000,
    slot: int = 3_600_000,
) -> DataFrame:
    """EMA over every point of arbitrarily long series, ordered by ``(ts, value)``.

    Points are cut into time blocks: ``block_size`` units of ``ts``, or runs of
    slots that :func:`time_blocks` joins so a block holds about
    ``target_block_points``. Three stages: (1) each block's length and end value
    from a zero seed; (2) per series, a scan over the block summaries (one row per
    block) gives each block's incoming value, seeded by the series' first point;
    (3) each block is rerun from its incoming value. Exact repeats of
    ``(keys, ts, value)`` count once. A task holds one block, never a whole series.
    """
    alpha = 2.0 / (span + 1)
    order_cols = (ts, value)
    pts = points.select(*keys, ts, value)
    if block_size is None:
        blocks = time_blocks(pts, keys, ts, target_block_points, slot)
        pts = pts.withColumn("slot", F.floor(F.col(ts) / slot)).join(blocks, [*keys, "slot"])
        block = F.col("block")
    else:
        block = F.floor(F.col(ts) / F.lit(block_size))
    pts = pts.select(*keys, ts, value, block.cast("bigint").alias("block"))
    summary_schema = T.StructType(
        [points.schema[k] for k in keys]
        + [T.StructField("block", T.LongType()), T.StructField("n", T.LongType()),
           T.StructField("first_value", T.DoubleType()), T.StructField("zero_seed_end", T.DoubleType())]
    )
    grouped = pts.groupBy(*keys, "block")
    summaries = grouped.applyInPandas(_block_summary_kernel(keys, order_cols, value, alpha), schema=summary_schema)
    seed_schema = T.StructType(
        [points.schema[k] for k in keys]
        + [T.StructField("block", T.LongType()), T.StructField("seed", T.DoubleType())]
    )
    seeds = summaries.groupBy(*keys).applyInPandas(_carry_kernel(keys, alpha), schema=seed_schema)
    names = list(keys) + [ts, value, "ema"]
    out_schema = T.StructType(
        [points.schema[k] for k in keys] + [points.schema[ts], points.schema[value], T.StructField("ema", T.DoubleType())]
    )
    return grouped.cogroup(seeds.groupBy(*keys, "block")).applyInPandas(
        _seeded_block_kernel(order_cols, value, alpha, names), schema=out_schema
    )
