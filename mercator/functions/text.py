"""Number-to-text formats of the printed reports.

Two formats need exact decimal arithmetic on the binary value of a double,
which Spark's own ``format_string``/``round`` do not give (they round the
shortest decimal text, so 1.005 becomes 1.01).  They run as Arrow-batched
pandas UDFs: one vectorised call per batch, no per-row Python round trip
through the JVM.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def shortest_plain(x: float) -> str:
    """Shortest decimal that reads back as the same double, without exponent,
    with at least one digit after the point (``3.5``, ``12.0``)."""
    if np.isnan(x):
        return "nan"
    if np.isinf(x):
        return "inf" if x > 0 else "-inf"
    return np.format_float_positional(x, unique=True, trim="0")


def two_decimals(x: float) -> str:
    """Two decimals, half away from zero, on the exact binary value."""
    return str(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@pandas_udf(T.StringType())
def shortest_plain_text(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else shortest_plain(float(v)))


@pandas_udf(T.StringType())
def two_decimal_text(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else two_decimals(float(v)))


def plain_number(c: Column) -> Column:
    return shortest_plain_text(c)


def fixed2(c: Column) -> Column:
    return two_decimal_text(c)
