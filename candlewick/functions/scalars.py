"""Scalar column functions.

All date rules are computed from epoch arithmetic, so they give UTC calendar
days whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
SECONDS_PER_DAY = 86_400

# Fear-and-greed labels and their 1-to-5 ordinal, matched exactly.
SENTIMENT_ORDINALS = {
    "Extreme Fear": 1,
    "Fear": 2,
    "Neutral": 3,
    "Greed": 4,
    "Extreme Greed": 5,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def closing_date(epoch_ms: Column | str) -> Column:
    """The day a market-chart point closes: its UTC calendar date minus one day.

    A point at 2024-01-02T00:00Z is the close of 2024-01-01, and so is every
    later point of 2024-01-02.
    """
    return F.date_from_unix_date((F.floor(_col(epoch_ms) / MS_PER_DAY) - 1).cast("int"))


def epoch_seconds_date(epoch_s: Column | str) -> Column:
    """UTC calendar date of an epoch-second count (no shift)."""
    return F.date_from_unix_date(F.floor(_col(epoch_s) / SECONDS_PER_DAY).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / (SECONDS_PER_DAY * 1_000_000)).cast("int"))


_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def iso_instant(text: Column | str) -> Column:
    """An ISO-8601 instant with an explicit UTC designator or offset; null otherwise.

    Up to nine fraction digits are accepted; digits beyond microseconds are dropped.
    """
    t = _col(text)
    return F.when(t.rlike(_ISO_INSTANT), F.try_to_timestamp(t))


def clean_double(c: Column | str) -> Column:
    """A double with NaN turned into null, so comparisons behave as in SQL."""
    v = _col(c)
    return F.when(~F.isnan(v), v)


_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def finite_number(text: Column | str) -> Column:
    """Text to double when it is a finite decimal number; '', '.', 'NaN', '1.5d' and '0x1p3' give null."""
    t = _col(text)
    v = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def strict_integer(text: Column | str, type_name: str = "bigint") -> Column:
    """Text to an integer when it is an optionally signed run of digits; null otherwise."""
    t = _col(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(type_name))


def sentiment_ordinal(label: Column | str) -> Column:
    """Fear-and-greed label to its ordinal (BIGINT); any other label gives null."""
    pairs = []
    for name, rank in SENTIMENT_ORDINALS.items():
        pairs += [F.lit(name), F.lit(rank).cast("bigint")]
    return F.try_element_at(F.create_map(*pairs), _col(label))


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def week_ending_sunday(d: Column | str) -> Column:
    """Label of the Monday-to-Sunday week holding a date: that week's Sunday."""
    return F.next_day(F.date_sub(_col(d), 1), "Sun")


def latest_value(value: Column | str, order: Column | str) -> Column:
    """Aggregate: the value at the greatest order among rows whose value is not null.

    Ties at the same order take the greatest value; null when no row has a value.
    A single max over ``(order, value)`` keeps the aggregate mergeable, so Spark
    combines rows map-side before the shuffle.
    """
    v = _col(value)
    o = _col(order)
    return F.max(F.struct(F.when(v.isNotNull(), o).alias("o"), v.alias("v")))["v"]


def _number_text(x: Column, decimals: int) -> Column:
    return F.coalesce(F.format_number(x, decimals), F.lit("nan"))


def fmt_money(x: Column | str) -> Column:
    """``$1,234.57``: dollar amount with thousands separators and two decimals."""
    return F.concat(F.lit("$"), _number_text(_col(x), 2))


def fmt_whole(x: Column | str) -> Column:
    """``1,234``: whole number with thousands separators."""
    return _number_text(_col(x), 0)


def fmt_fixed(x: Column | str, decimals: int) -> Column:
    """Plain fixed-point text without separators, for example ``46.4``."""
    v = _col(x)
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.coalesce(F.call_function("format_number", v, F.lit(pattern)), F.lit("nan"))


def flatten_struct(schema_field_type, prefix: str, sep: str = "_") -> dict[str, Column]:
    """Leaf columns of a nested struct column, keyed and aliased by their path joined with ``sep``.

    ``flatten_struct(df.schema["j"].dataType, "j")`` gives ``j_data_quote_USD_x``
    style names for every leaf, walking nested structs (arrays stay whole).
    """
    from pyspark.sql.types import StructType

    cols: dict[str, Column] = {}

    def walk(dtype, path: list[str]) -> None:
        for field in dtype.fields:
            here = path + [field.name]
            if isinstance(field.dataType, StructType):
                walk(field.dataType, here)
            else:
                c = F.col(prefix)
                for part in here:
                    c = c[part]
                cols[sep.join(here)] = c.alias(sep.join(here))

    walk(schema_field_type, [])
    return cols
