"""The location hierarchy: region > district > ward > village.

The hierarchy is a fixed-size dimension (thousands of nodes), so it is
flattened once into one row per village and broadcast into the big joins.
Parents are always looked up among live rows (``legacy_id`` NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinroll.operators.versions import live

LEVELS = ("region", "district", "ward", "village")
LEVEL_TYPES = {"region": "R", "district": "D", "ward": "W", "village": "V"}


def _level(area: DataFrame, level: str) -> DataFrame:
    return live(area).select(
        F.col("id").alias(f"{level}_id"),
        F.col("uuid").alias(f"{level}_uuid"),
        F.col("code").alias(f"{level}_code"),
        F.col("name").alias(f"{level}_name"),
        F.col("parent_id").alias(f"{level}_parent_id"),
        F.col("validity_to").isNull().alias(f"{level}_current"),
    )


def location_paths(area: DataFrame, small: bool = False) -> DataFrame:
    """One row per live village with its ward, district and region.

    ``small`` says that the caller has checked the size of ``area``, so its levels may be broadcast.

    A missing parent leaves that level NULL; ``all_current`` is true only when
    all four rows exist and are current.
    """
    villages = live(area).filter(F.col("type") == "V").select(
        F.col("id").alias("village_id"), F.col("uuid").alias("village_uuid"),
        F.col("code").alias("village_code"), F.col("name").alias("village_name"),
        F.col("parent_id").alias("village_parent_id"),
        F.col("validity_to").isNull().alias("village_current"))
    ward, district, region = (F.broadcast(_level(area, n)) if small else _level(area, n)
                              for n in ("ward", "district", "region"))
    paths = (villages
             .join(ward, F.col("village_parent_id") == F.col("ward_id"), "left")
             .join(district, F.col("ward_parent_id") == F.col("district_id"), "left")
             .join(region, F.col("district_parent_id") == F.col("region_id"), "left"))
    all_current = F.coalesce(
        F.col("village_current") & F.col("ward_current")
        & F.col("district_current") & F.col("region_current"), F.lit(False))
    return paths.select(
        "village_id", "village_uuid", "village_code", "village_name",
        "ward_id", "ward_uuid", "ward_code", "ward_name",
        "district_id", "district_uuid", "district_code", "district_name",
        "region_id", "region_uuid", "region_code", "region_name",
        all_current.alias("all_current"))


def village_paths(area: DataFrame, broadcast: bool = False) -> DataFrame:
    """``location_paths`` keyed by ``village_id``, hinted for broadcast when the
    caller has checked that the hierarchy is small."""
    paths = location_paths(area, broadcast)
    return F.broadcast(paths) if broadcast else paths


def registry_paths(reg) -> DataFrame:
    """``village_paths`` of a registry, planned once and reused by every join.

    Broadcast when the location table passes the registry's size check;
    otherwise the joins shuffle on the village id.
    """
    return reg.derived("village_paths", lambda r: village_paths(r.area, r.small("area")))


def level_column(level: int | str) -> str:
    """Column of ``location_paths`` holding the ancestor id at ``level``.

    Level 0 is the region, 1 the district, 2 the ward and 3 the village.
    """
    name = LEVELS[level] if isinstance(level, int) else level
    return f"{name}_id"


def location_subtree(area: DataFrame, location_id: int | None, broadcast: bool = False) -> DataFrame:
    """A current node and its current descendants, stopping below closed nodes.

    ``0`` starts from every current node and ``None`` from the current
    regions.  The tree is four levels deep, so the walk is three joins of the
    node table (broadcast when the caller has checked its size) rather than a
    recursion.
    """
    nodes = live(area).filter(F.col("validity_to").isNull()).select("id", "type", "parent_id")
    if location_id == 0:
        return nodes.dropDuplicates(["id"])
    if location_id is None:
        frontier = nodes.filter(F.col("type") == "R")
    else:
        frontier = nodes.filter(F.col("id") == F.lit(location_id))
    found = frontier
    small = F.broadcast(nodes) if broadcast else nodes
    for _ in range(len(LEVELS) - 1):
        frontier = small.join(frontier.select(F.col("id").alias("_parent")),
                              F.col("parent_id") == F.col("_parent"), "left_semi")
        found = found.unionByName(frontier)
    return found.dropDuplicates(["id"])


def clean_village(village: Column) -> Column:
    """Village id with the legacy value 0 read as none."""
    return F.when(village != 0, village)


def officers_in_area(officers: DataFrame, area: DataFrame, location_id: int,
                     broadcast: bool = False) -> DataFrame:
    """Current officers posted in a district, or in a region directly or via its districts.

    The OR of "district matches" and "region matches" is turned into an
    equi-join on an exploded pair of candidate locations.  ``0`` means any.
    """
    cur = officers.filter(F.col("validity_to").isNull())
    if location_id == 0:
        return cur
    nodes = live(area).select(
        F.col("id").alias("_loc"), F.col("type").alias("_type"),
        F.col("parent_id").alias("_parent"))
    if broadcast:
        nodes = F.broadcast(nodes)
    posted = cur.join(nodes, F.col("location_id") == F.col("_loc"), "left")
    district = F.when(F.col("_type") == "D", F.col("location_id"))
    region = F.when(F.col("_type") == "R", F.col("location_id")).when(
        F.col("_type") == "D", F.col("_parent"))
    matches = posted.filter((district == F.lit(location_id)) | (region == F.lit(location_id)))
    return matches.drop("_loc", "_type", "_parent")
