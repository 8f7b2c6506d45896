"""Activity bitmaps: a list of active dates packed into one integer."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def datelist_bitmap(dates: Column, as_of: Column, days: int = 31, top_bit: int = 31) -> Column:
    """Bit ``top_bit - days_ago`` set for each date ``days_ago`` (0 .. days-1) before ``as_of``.

    The fold runs inside each row (``aggregate`` over the array), so no row expansion,
    join or shuffle is needed.
    """
    return F.aggregate(
        dates,
        F.lit(0).cast("long"),
        lambda acc, d: F.when(
            F.datediff(as_of, d).between(0, days - 1),
            # A power of two is exact in a double, so the cast back to long is exact.
            acc.bitwiseOR(F.pow(F.lit(2.0), F.lit(top_bit) - F.datediff(as_of, d)).cast("long")),
        ).otherwise(acc),
    )


def bit_string(bits: Column, width: int = 32) -> Column:
    """The low ``width`` bits as '0'/'1' characters, most significant first."""
    mask = (1 << width) - 1
    return F.lpad(F.bin(bits.bitwiseAND(F.lit(mask).cast("long"))), width, "0")


def any_bit_in(bits: Column, high: int, low: int) -> Column:
    """True when a bit in positions ``low..high`` (inclusive) is set."""
    mask = sum(1 << b for b in range(low, high + 1))
    return bits.bitwiseAND(F.lit(mask).cast("long")) != 0
