"""Joins that stay balanced when a few keys carry most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_lookup(big: DataFrame, small: DataFrame, key: str, salt_from: list[str],
                  salts: int = 16, how: str = "inner") -> DataFrame:
    """Equi-join a large, skewed table to a lookup table on ``key``.

    Each large row gets a salt from a hash of ``salt_from`` and the lookup rows
    are repeated once per salt, so a key holding a third of the large side is
    spread over ``salts`` tasks instead of one.  Spark still broadcasts the
    lookup side by itself when its measured size is under the broadcast
    threshold; the salt keeps the shuffle join balanced when it is not.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*salt_from), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                                  F.lit(salts - 1).cast("bigint"))))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
