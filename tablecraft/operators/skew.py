"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


#: Rows of one key that a single task should join.
ROWS_PER_SALT = 1_000_000


def heaviest_keys(counts: DataFrame, keys: Sequence[str], count_col: str, n: int,
                  rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """The ``n`` keys with most rows and the ``salts`` that each needs: a table safe to broadcast.

    A key gets one salt per ``rows_per_salt`` rows, so its share of a task stays the same as it grows;
    keys that need no second one are left out.  Planned as a top-k, so each partition forwards only its
    ``n`` best keys.  Ties are broken by the keys, so the table is the same each time it is computed.
    """
    top = counts.orderBy(F.desc(count_col), *keys).limit(n)
    salts = F.ceil(F.col(count_col) / F.lit(rows_per_salt)).cast("long")
    return top.select(*keys, salts.alias("salts")).where(F.col("salts") > 1)


def salted_join(fact: DataFrame, dim: DataFrame, keys: Sequence[str], how: str, hot: DataFrame) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``keys`` with the rows of each key in ``hot`` spread over its ``salts``.

    Fact rows of a hot key get a salt from a hash of the whole row (stable when a task is retried); the
    matching dimension rows are copied once per salt.  Other keys keep salt 0.  Each fact row meets
    exactly the dimension rows it meets in the plain join, so the result equals the plain ``inner`` or
    ``left`` join.  Only ``hot``, a table of ``heaviest_keys``, is broadcast.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    marker = F.broadcast(hot.select(*keys, F.col("salts").alias("_salts")))
    salts = F.coalesce("_salts", F.lit(1).cast("long"))
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = fact.join(marker, list(keys), "left").withColumn("_salt", F.pmod(row_hash, salts)).drop("_salts")
    salted_dim = (dim.join(marker, list(keys), "left")
                  .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), salts - 1))).drop("_salts"))
    return salted_fact.join(salted_dim, [*keys, "_salt"], how).drop("_salt")
