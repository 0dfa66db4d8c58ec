"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NS_PER_MS = 1_000_000.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def ns_to_ms(c: str | Column) -> Column:
    """Integer nanoseconds (durations or session clocks) to double milliseconds."""
    return _col(c) / F.lit(NS_PER_MS)


def to_int(c: str | Column) -> Column:
    """A floating counter (lap number, stint, tyre life, position) as an int.

    NaN and NULL give NULL; fractions are truncated toward zero.
    """
    return nan_to_null(c).cast("int")


def digits_to_int(c: str | Column) -> Column:
    """Text of one or more ASCII digits as an int, else NULL.

    Empty strings, signs, spaces, decimals and letters give NULL; leading
    zeros are allowed. Values too large for an int give NULL too.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def booleans_to_int(df: DataFrame) -> DataFrame:
    """``df`` with every true/false column as 1 and 0; NULL stays NULL."""
    return df.withColumns({name: F.col(f"`{name}`").cast("int") for name, kind in df.dtypes if kind == "boolean"})


# Finishing band of a classified position: 1-5, 6-10, 11-15, 16 and beyond.
BAND_UPPER_BOUNDS = (5, 10, 15)


def finishing_band(position: str | Column) -> Column:
    """Band of a finishing position: <=5 -> 0, <=10 -> 1, <=15 -> 2, above -> 3.

    NULL (and NaN) stay NULL. A pit-lane grid start (0) falls in band 0.
    """
    p = nan_to_null(position)
    return (
        F.when(p <= BAND_UPPER_BOUNDS[0], 0)
        .when(p <= BAND_UPPER_BOUNDS[1], 1)
        .when(p <= BAND_UPPER_BOUNDS[2], 2)
        .when(p > BAND_UPPER_BOUNDS[2], 3)
        .cast("int")
    )


def event_slug(name: str | Column) -> Column:
    """Event name lower-cased with every space, '-' and '/' turned into '_'.

    Accents and all other characters are kept, as the raw lake names them.
    """
    return F.translate(F.lower(_col(name)), " -/", "___")
