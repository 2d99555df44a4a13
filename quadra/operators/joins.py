"""Join helpers for keys that may be NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_on_present_keys(df: DataFrame, other: DataFrame, keys: list[str], spread: str = "id") -> DataFrame:
    """Left join on ``keys`` where rows with a NULL key cannot match.

    Such rows would all hash to one shuffle partition; instead their text key
    (``keys[1]``) is replaced, for the join only, by a unique value built from
    ``spread`` that matches nothing, so they spread evenly in the same pass.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    text_key = keys[1]
    join_key = F.when(present, F.col(text_key)).otherwise(F.concat(F.lit("\u0000"), F.col(spread).cast("string")))
    left = df.withColumn("_jk", join_key)
    right = other.withColumnRenamed(text_key, "_jk")
    on = [k if k != text_key else "_jk" for k in keys]
    return left.join(right, on, "left").drop("_jk")
