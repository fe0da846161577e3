"""Join helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


NULL_KEY_SPREAD = 4096


def lookup(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Left join on a nullable foreign key, with NULL keys spread over partitions.

    Hash partitioning sends every NULL key to one reducer, and people
    without a household or policies without an officer can be a large share
    of a table.  A NULL key is replaced by one of many negative stand-ins
    for the shuffle; the join also requires the real key to be non-NULL, so
    the stand-ins never match and the result is that of a plain left join.
    The stand-in is a hash of the row's own values, not a random number, so a
    task recomputed after a lost executor sends each row where it went before.
    """
    # The row's id alone keeps the scan to the columns that the job asks for.
    atomic = ["id"] if "id" in left.columns else [
        f.name for f in left.schema.fields if not isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType))]
    spread = F.pmod(F.xxhash64(*atomic), F.lit(NULL_KEY_SPREAD)) if atomic else F.lit(0)
    salt = F.coalesce(F.col(left_key).cast("bigint"), -(F.lit(1) + spread).cast("bigint"))
    keyed = left.withColumn("_lookup_key", salt)
    joined = keyed.join(right, (F.col("_lookup_key") == right[right_key]) & F.col(left_key).isNotNull(), "left")
    return joined.drop("_lookup_key")
