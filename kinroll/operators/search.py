"""The person, household and coverage searches, and their building blocks.

Each search is one logical plan: filters, semi joins for membership tests and
broadcast joins to the location dimension.  Catalyst pushes the filters into
the Parquet scans and prunes the columns that are not needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinroll.config import DEFAULT_CONFIG, RegistryConfig
from kinroll.operators import filters, scope
from kinroll.operators.versions import current, live, valid_rows
from kinroll.sources.registry import Registry, dimension

# A hook receives the DataFrame being searched, the caller's argument and the
# user's districts, and returns an extra predicate or None to decline.
SearchHook = Callable[[DataFrame, Any, Any], "Column | None"]


class SearchRefused(ValueError):
    """A search argument was given that no registered hook accepted."""


def apply_extra_filters(df: DataFrame, hooks: Sequence[SearchHook], argument: Any = None,
                        districts: Iterable[int] | None = None,
                        refuse_if_declined: bool = False) -> DataFrame:
    """AND the predicates of the hooks that accept; a hook returns None to decline."""
    accepted = [p for p in (hook(df, argument, districts) for hook in hooks) if p is not None]
    if refuse_if_declined and argument is not None and hooks and not accepted:
        raise SearchRefused("no search hook accepted the argument")
    for predicate in accepted:
        df = df.filter(predicate)
    return df


def named_uuids(requests: DataFrame, columns: Sequence[str] = ("person_uuid",)) -> DataFrame:
    """One row per (request, lower-cased uuid) named in the given columns and target_uuids."""
    named = F.array_distinct(F.filter(
        F.concat(F.array(*[F.lower(F.col(c)) for c in columns]),
                 F.transform(F.coalesce(F.col("target_uuids"), F.array().cast("array<string>")),
                             lambda u: F.lower(u))),
        lambda u: u.isNotNull()))
    return requests.select("*", F.explode(named).alias("named_uuid"))


def changed_by(reg: Registry) -> DataFrame:
    """Per client change id, the current people its requests name (replays once)."""
    requests = (reg.change_request.filter(F.col("client_change_id").isNotNull())
                .select("request_id", "client_change_id", "person_uuid", "target_uuids")
                .dropDuplicates(["request_id", "client_change_id"]))
    named = named_uuids(requests).select("client_change_id", "named_uuid").distinct()
    people = current(reg.insuree).select(F.lower("uuid").alias("_uuid"), F.col("id").alias("person_id"))
    return (named.join(people, F.col("named_uuid") == F.col("_uuid"))
            .select("client_change_id", "person_id").distinct())


def families_changed_by(reg: Registry) -> DataFrame:
    requests = (reg.change_request.filter(F.col("client_change_id").isNotNull())
                .select("request_id", "client_change_id", "family_uuid", "target_uuids")
                .dropDuplicates(["request_id", "client_change_id"]))
    named = named_uuids(requests, ("family_uuid",)).select("client_change_id", "named_uuid").distinct()
    families = current(reg.household).select(F.lower("uuid").alias("_uuid"), F.col("id").alias("family_id"))
    return (named.join(families, F.col("named_uuid") == F.col("_uuid"))
            .select("client_change_id", "family_id").distinct())


def search_persons(reg: Registry, where: Column | None = None, uuid: str | None = None,
                   chf_id: str | None = None, show_history: bool = False,
                   location_id: int | None = None, level: int | None = None,
                   change_id: str | None = None, ignore_location: bool = False,
                   districts: Iterable[int] | None = None,
                   hooks: Sequence[SearchHook] = (), hook_argument: Any = None,
                   config: RegistryConfig = DEFAULT_CONFIG) -> DataFrame:
    """The main person search; every given condition is combined with AND.

    A search by uuid sees every version; otherwise ``show_history`` decides.
    The location uses the person's own village before the household's, while
    the user's districts admit either.  Placeholder numbers are hidden.
    """
    people = reg.insuree
    if uuid is not None:
        people = people.filter(F.lower("uuid") == F.lit(uuid.lower()))
    else:
        people = valid_rows(people, show_history=show_history)
    if chf_id is not None:
        people = people.filter(F.col("chf_id") == F.lit(chf_id)) if filters.number_accepted(
            chf_id, config.numbers.length) else people.limit(0)
    if where is not None:
        people = people.filter(where)
    if change_id is not None:
        linked = changed_by(reg).filter(F.col("client_change_id") == F.lit(change_id))
        people = people.join(linked.select(F.col("person_id").alias("_linked")),
                             F.col("id") == F.col("_linked"), "left_semi")
    by_location = location_id is not None and not ignore_location
    if by_location or districts:
        # Both tests need each person's place, which takes a join with the households.
        people = scope.with_places(people, reg)
    if by_location:
        people = scope.persons_in_location(reg, location_id, level, persons=people)
    people = scope.scope_persons(reg, districts, persons=people).select(*reg.insuree.columns)
    people = filters.hide_placeholder_persons(people, config.placeholder_numbers)
    return apply_extra_filters(people, hooks, hook_argument, districts)


def families_by_head(reg: Registry, head_where: Column, families: DataFrame | None = None) -> DataFrame:
    """Households whose head is a current person matching ``head_where``."""
    households = current(reg.household) if families is None else families
    heads = current(reg.insuree).filter(F.coalesce(head_where, F.lit(False)))
    return households.join(heads.select(F.col("id").alias("_head")),
                           F.col("head_person_id") == F.col("_head"), "left_semi")


def families_by_member(reg: Registry, member_where: Column,
                       families: DataFrame | None = None) -> DataFrame:
    """Households where one and the same current member meets every condition."""
    households = current(reg.household) if families is None else families
    members = current(reg.insuree).filter(F.coalesce(member_where, F.lit(False)))
    return households.join(members.select(F.col("family_id").alias("_fam")),
                           F.col("id") == F.col("_fam"), "left_semi")


def families_by_officer(reg: Registry, officer_id: int, families: DataFrame | None = None) -> DataFrame:
    """Households with any policy row, current or closed, from the officer."""
    households = current(reg.household) if families is None else families
    sold = reg.family_policy.filter(F.col("officer_id") == F.lit(officer_id))
    return households.join(sold.select(F.col("family_id").alias("_fam")),
                           F.col("id") == F.col("_fam"), "left_semi")


def families_by_location(reg: Registry, location_where: Column, families: DataFrame | None = None) -> DataFrame:
    """Households whose own location, of any type and validity, matches ``location_where``.

    Adds the location's name as ``location_name``.
    """
    households = current(reg.household) if families is None else families
    places = dimension(reg, "area", reg.area.filter(location_where).select(
        F.col("id").alias("location_id"), F.col("name").alias("location_name")))
    return households.join(places, "location_id")


def search_families(reg: Registry, where: Column | None = None, head_where: Column | None = None,
                    member_where: Column | None = None, poor: bool | None = None,
                    officer_id: int | None = None, show_history: bool = False,
                    location_id: int | None = None, level: int | None = None,
                    change_id: str | None = None, districts: Iterable[int] | None = None,
                    hooks: Sequence[SearchHook] = (), hook_argument: Any = None,
                    config: RegistryConfig = DEFAULT_CONFIG, location_where: Column | None = None) -> DataFrame:
    """The main household search.

    Head and member conditions are semi joins, so a household never repeats
    however many members match.
    """
    households = valid_rows(reg.household, show_history=show_history)
    if where is not None:
        households = households.filter(where)
    if poor is not None:
        households = filters.filter_poverty(households, poor)
    if location_id is not None:
        households = scope.families_in_location(reg, location_id, level, families=households)
    if location_where is not None:
        households = families_by_location(reg, location_where, households).select(*households.columns)
    if head_where is not None:
        households = families_by_head(reg, head_where, households)
    if member_where is not None:
        households = families_by_member(reg, member_where, households)
    if officer_id is not None:
        households = families_by_officer(reg, officer_id, households)
    if change_id is not None:
        linked = families_changed_by(reg).filter(F.col("client_change_id") == F.lit(change_id))
        households = households.join(linked.select(F.col("family_id").alias("_linked")),
                                     F.col("id") == F.col("_linked"), "left_semi")
    households = scope.scope_families(reg, districts, families=households)
    households = filters.hide_placeholder_families(households, reg.insuree, config.placeholder_numbers)
    return apply_extra_filters(households, hooks, hook_argument, districts)


def search_coverage(reg: Registry, where: Column | None = None, person_where: Column | None = None,
                    policy_where: Column | None = None, location_id: int | None = None,
                    level: int | None = None, districts: Iterable[int] | None = None,
                    hooks: Sequence[SearchHook] = (), hook_argument: Any = None) -> DataFrame:
    """Coverage rows of any validity, by coverage dates, person, policy and place.

    No validity or placeholder filter applies.  Hooks must accept a given
    argument or the search is refused.
    """
    rows = reg.coverage
    if where is not None:
        rows = rows.filter(where)
    if person_where is not None:
        people = live(reg.insuree).filter(F.coalesce(person_where, F.lit(False)))
        rows = rows.join(people.select(F.col("id").alias("_pid")),
                         F.col("person_id") == F.col("_pid"), "left_semi")
    if policy_where is not None:
        policies = reg.family_policy.filter(F.coalesce(policy_where, F.lit(False)))
        rows = rows.join(policies.select(F.col("id").alias("_pol")),
                         F.col("policy_id") == F.col("_pol"), "left_semi")
    if location_id is not None:
        located = scope.persons_in_location(reg, location_id, level, persons=live(reg.insuree))
        rows = rows.join(located.select(F.col("id").alias("_pid")),
                         F.col("person_id") == F.col("_pid"), "left_semi")
    rows = scope.scope_coverage(reg, districts, coverage=rows)
    return apply_extra_filters(rows, hooks, hook_argument, districts, refuse_if_declined=True)


def family_members(reg: Registry, families: DataFrame) -> DataFrame:
    """Current members of the given household rows: head first, then oldest first."""
    members = current(reg.insuree).select(
        F.col("family_id"), F.col("id").alias("person_id"), "head", "dob")
    fams = families.select(F.col("id").alias("family_id"), F.col("uuid").alias("family_uuid"))
    joined = fams.join(members, "family_id")
    order = Window.partitionBy("family_uuid").orderBy(
        F.col("head").desc_nulls_last(), F.col("dob").asc_nulls_last(), F.col("person_id"))
    return joined.select("family_uuid", "person_id",
                         F.row_number().over(order).cast("int").alias("member_rank"), "head", "dob")


def sort_keys(keys: Sequence[tuple[str, bool]], tiebreak: str = "id") -> list[Column]:
    """Caller-chosen keys (name, ascending), NULLs last, with ``id`` added last."""
    cols = [F.col(name).asc_nulls_last() if asc else F.col(name).desc_nulls_last()
            for name, asc in keys]
    if tiebreak not in [name for name, _ in keys]:
        cols.append(F.col(tiebreak).asc_nulls_last())
    return cols


def order_results(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    return df.orderBy(*sort_keys(keys))


def total_count(df: DataFrame) -> DataFrame:
    """Size of a search before paging, as one row."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("total"))


def page_results(df: DataFrame, keys: Sequence[tuple[str, bool]], first: int,
                 offset: int = 0) -> DataFrame:
    """One page, numbered by its position in the whole order.

    The sort runs as a top-k (offset + first rows); the page, bounded by its
    size, is numbered afterwards.  The total for ``has_next`` is a scalar
    subquery, not a driver-side count.
    """
    keys_cols = sort_keys(keys)
    total = df.select(F.count(F.lit(1))).scalar()
    page = order_results(df, keys).offset(offset).limit(first)
    numbered = page.withColumn("position",
                               (F.row_number().over(Window.orderBy(*keys_cols)) + F.lit(offset))
                               .cast("bigint"))
    return (numbered
            .withColumn("has_next", total > F.lit(offset + first))
            .withColumn("has_previous", F.lit(offset > 0)))
