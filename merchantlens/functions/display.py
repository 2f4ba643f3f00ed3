"""Display text for report tables, as one projection over a table of any size.

Doubles show two decimals with comma thousands separators, rounded half-even
from the exact binary value; integer counts show digits with separators;
booleans show 'true' or 'false'; NULL shows as the empty string.  Key columns
listed in ``plain`` show their digits without separators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def format_value(col: Column, dtype: T.DataType, *, decimals: int = 2, plain: bool = False) -> Column:
    """Text of one value by its type."""
    if isinstance(dtype, T.BooleanType):
        text = F.when(col, F.lit("true")).when(~col, F.lit("false"))
    elif isinstance(dtype, _FRACTIONAL):
        text = _grouped_decimal(col, decimals)
    elif isinstance(dtype, _INTEGRAL) and not plain:
        text = F.format_number(col.cast("decimal(38,0)"), 0)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def _grouped_decimal(col: Column, decimals: int) -> Column:
    """Half-even rounding of the exact binary value, with thousands separators; NaN and infinities as Spark writes them."""
    exact = col.cast("double")
    finite = ~F.isnan(exact) & (F.abs(exact) != F.lit(float("inf")))
    return F.when(finite, F.format_number(exact, decimals)).otherwise(exact.cast("string"))


def format_for_display(df: DataFrame, *, plain=(), decimals: int = 2) -> DataFrame:
    """Every column of ``df`` as display text, names and order kept."""
    cols = [
        format_value(F.col(f.name), f.dataType, decimals=decimals, plain=f.name in plain).alias(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)
