"""Exact decimal arithmetic for money and ratios.

Spark keeps only six decimal places when the precision of a decimal result
would pass 38 digits, so a quotient rounded to two places can be rounded
twice. These helpers shift values by powers of ten in steps whose result
types stay within 38 digits, divide whole numbers with an exact remainder,
and so round every ratio and mean once, half away from zero, from its exact
value. All work stays in JVM expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _whole(value: int) -> Column:
    return F.lit(value).cast(WHOLE)


def as_units(col: Column | str, scale: int = 2) -> Column:
    """The value times 10**scale as a whole decimal(38,0).

    Exact for inputs with at most `scale` decimal places. Each step multiplies
    a decimal(30, s) by at most 10**6, whose result type is decimal(38, s), so
    no step loses places.
    """
    c = _col(col)
    remaining = scale
    current = scale
    while remaining > 0:
        step = min(6, remaining)
        c = c.cast(f"decimal(30,{current})") * F.lit(10**step).cast("decimal(7,0)")
        current -= step
        remaining -= step
        c = c.cast(f"decimal(38,{current})")
    return c.cast(WHOLE)


def from_units(whole: Column, places: int) -> Column:
    """A whole count of 10**-places units as decimal(38, places), exactly."""
    if places == 0:
        return whole.cast(WHOLE)
    unit = F.lit("0." + "0" * (places - 1) + "1").cast(f"decimal({places},{places})")
    return (whole.cast(f"decimal({37 - places},0)") * unit).cast(f"decimal(38,{places})")


def _round_div_whole(n: Column, d: Column) -> Column:
    """round(n / d) half away from zero for whole decimals n and d != 0, exactly."""
    a = F.abs(n) * _whole(2) + F.abs(d)
    b = F.abs(d) * _whole(2)
    q = ((a - a % b) / b).cast(WHOLE)
    return F.when((n < 0) != (d < 0), -q).otherwise(q)


def exact_quotient(
    num: Column | str,
    den: Column | str,
    places: int = 2,
    factor: int = 1,
    scale: int = 2,
) -> Column:
    """factor * num / den rounded half away from zero to `places`, NULL when den is 0.

    `scale` is the largest number of decimal places in either input; both are
    scaled to whole numbers by 10**scale before dividing.
    """
    n = (as_units(num, scale) * _whole(factor * 10**places)).cast(WHOLE)
    d = as_units(den, scale)
    return F.when(d != 0, from_units(_round_div_whole(n, d), places))


def round_money(col: Column | str, places: int = 2) -> Column:
    """Round half away from zero to `places` as decimal(38, places)."""
    return F.round(_col(col), places).cast(f"decimal(38,{places})")


def clamp(col: Column | str, places: int = 2) -> Column:
    """Floor at zero, then round half away from zero: the pricing rule for amounts; NULL stays NULL.

    `greatest` skips NULLs, so the floor is applied only to present values.
    """
    c = _col(col)
    return F.when(c.isNotNull(), round_money(F.greatest(c, F.lit(0)), places))


def fixed(col: Column | str, places: int, digits: int = 20) -> Column:
    """Cast to decimal(digits + places, places), leaving room to add such values exactly."""
    return _col(col).cast(f"decimal({digits + places},{places})")
