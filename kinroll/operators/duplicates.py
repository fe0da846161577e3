"""People who were probably registered more than once."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinroll.config import DEFAULT_CONFIG
from kinroll.operators.components import components
from kinroll.operators.versions import current
from kinroll.sources.registry import Registry

IDENTITY_COLUMNS = ("chf_id", "national_id", "passport")


def duplicate_people(reg: Registry,
                     placeholders: Sequence[str] = DEFAULT_CONFIG.placeholder_numbers) -> DataFrame:
    """Current people linked by any chain of shared identity numbers, with their group.

    Each column is compared only with itself, without white space and with a-z in
    one case.  Empty values and placeholder insurance numbers link nobody.  Everyone
    who has a number is linked to the smallest id that has it, so a number shared by
    very many people gives one link each, not one per pair.
    """
    people = current(reg.insuree)
    # Characters beyond the replacement's length are removed.
    same = [F.struct(F.lit(name).alias("kind"),
                     F.translate(name, string.ascii_uppercase + " \t\r\n", string.ascii_lowercase).alias("value"))
            for name in IDENTITY_COLUMNS]
    numbers = (people.select("id", F.explode(F.array(*same)).alias("number")).select("id", "number.*")
               .filter((F.col("value") != "") & ~((F.col("kind") == "chf_id") & F.col("value").isin(*placeholders))))
    shared = (numbers.groupBy("kind", "value").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .filter(F.col("first") < F.col("last")))
    groups = components(numbers.join(shared, ["kind", "value"]).select(F.col("id").alias("a"), F.col("first").alias("b")))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("group_id"), "group_size")
