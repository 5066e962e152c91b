"""Text renderings of numbers for reports and exports."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def grouped_2dp(c: Column) -> Column:
    """en-US grouping with at most 2 decimals and trailing zeros dropped: 1234.5 -> '1,234.5'.

    Halves round away from zero. Null stays null.
    """
    text = F.format_number(F.round(c, 2), 2)
    return F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def pct_2dp(c: Column) -> Column:
    """Two decimals and a percent sign: 16.6666 -> '16.67%'. Null stays null."""
    return F.when(c.isNotNull(), F.format_string("%.2f%%", F.round(c, 2)))


def shortest_text(x: float, decimals: int | None = None, grouped: bool = False) -> str:
    """A number as plain digits, starting from the shortest decimal that reads back as ``x``.

    ``decimals`` rounds to so many places, halves away from zero; ``grouped`` puts commas between
    thousands. A negative number that rounds to zero keeps its sign.
    """
    number = Decimal(repr(x))
    if decimals is not None:
        with localcontext() as context:
            context.prec = 400  # more digits than any double has
            number = number.quantize(Decimal(1).scaleb(-decimals), ROUND_HALF_UP)
    return format(number, ",f" if grouped else "f")


def trimmed(text: str) -> str:
    """``text`` without the zeros that end its fraction."""
    return text.rstrip("0").rstrip(".") if "." in text else text


def csv_figures(value: Column, diff: Column, pct: Column) -> Column:
    """A yearly row's exported cells as a struct: ``value`` in full, ``diff`` grouped and ``pct`` with two decimals.

    Python formats them because Java 17 does not always find the shortest digits of a double.
    """
    @F.pandas_udf("value string, diff string, pct string")
    def cells(value: pd.Series, diff: pd.Series, pct: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "value": ["" if pd.isna(x) else trimmed(shortest_text(x)) for x in value],
            "diff": ["-" if pd.isna(x) else trimmed(shortest_text(x, 2, grouped=True)) for x in diff],
            "pct": ["-" if pd.isna(x) else shortest_text(x, 2) + "%" for x in pct],
        })

    return cells(value, diff, pct)
