"""Table-wide data-quality audits.

Each audit scans a whole table and returns its key with an error code or
reason.  Uniqueness is settled by aggregation (partial aggregation collapses
a hot number such as the placeholder before the shuffle), never by a window
over the number, and the join back is left to adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinroll.config import DEFAULT_CONFIG, NumberRules, RegistryConfig
from kinroll.functions import checks
from kinroll.functions.limits import FIELD_LIMITS, too_long
from kinroll.operators.versions import current
from kinroll.sources.registry import Registry, dimension

# A caller's number rule: Column -> error code Column (0 when valid).
NumberRule = Callable[[Column], Column]

# Tasks over which the holders of one number are spread.
NUMBER_SALTS = 32


def first_holders(people: DataFrame) -> DataFrame:
    """Per non-empty number, the id and uuid of its first holder (lowest id)."""
    holders = people.filter(F.col("chf_id").isNotNull() & (F.col("chf_id") != ""))
    return holders.groupBy(F.col("chf_id").alias("_num")).agg(
        F.min("id").alias("first_holder_id"),
        F.min_by("uuid", "id").alias("_first_uuid"), F.count(F.lit(1)).alias("_holders"))


def with_taken_flag(people: DataFrame) -> DataFrame:
    """Adds ``taken``: the number's first holder is another person.

    A placeholder number can be held by a tenth of all people.  Only numbers with
    several holders enter the join, each repeated for every salt, so that the
    people who share one are spread over that many tasks.
    """
    holders = first_holders(people).where("_holders > 1").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUMBER_SALTS - 1))))
    salted = people.withColumn("_own_salt", F.pmod(F.xxhash64("id"), F.lit(NUMBER_SALTS)).cast("int"))
    joined = salted.join(holders, (F.col("chf_id") == F.col("_num")) & (F.col("_own_salt") == F.col("_salt")),
                         "left").drop("_own_salt", "_salt", "_holders")
    taken = F.coalesce((F.col("id") > F.col("first_holder_id"))
                       & ~F.col("uuid").eqNullSafe(F.col("_first_uuid")), F.lit(False))
    return joined.withColumn("taken", taken)


def number_conflicts(reg: Registry) -> DataFrame:
    """Current rows whose number's first holder is someone else."""
    flagged = with_taken_flag(current(reg.insuree))
    return flagged.filter("taken").select("id", "chf_id", "first_holder_id")


def number_error(number: Column, taken: Column, rules: NumberRules,
                 rule: NumberRule | None = None) -> Column:
    """First failure wins: taken; then a custom rule, or length and check digit."""
    tail = rule(number) if rule is not None else checks.number_format_error(
        number, rules.length, rules.modulus)
    return F.when(taken, F.lit(checks.TAKEN)).otherwise(tail).cast("int")


def audit_numbers(reg: Registry, config: RegistryConfig = DEFAULT_CONFIG,
                  rule: NumberRule | None = None) -> DataFrame:
    """Every current person's number: taken, empty, length, malformed, check digit."""
    flagged = with_taken_flag(current(reg.insuree))
    code = number_error(F.col("chf_id"), F.col("taken"), config.numbers, rule)
    return (flagged.withColumn("error_code", code)
            .select("id", "uuid", "chf_id", (F.col("error_code") == 0).alias("is_valid"), "error_code"))


def audit_with_rule(reg: Registry, rule: NumberRule) -> DataFrame:
    """Number audit with a caller's rule in place of the length and check-digit tests."""
    return audit_numbers(reg, rule=rule)


def audit_modulus(reg: Registry, modulus: int) -> DataFrame:
    people = current(reg.insuree).filter(F.col("chf_id").isNotNull())
    return people.select("id", "chf_id", checks.modulus_error(F.col("chf_id"), modulus).alias("error_code"))


def audit_mod10(reg: Registry) -> DataFrame:
    people = current(reg.insuree).filter(F.col("chf_id").isNotNull())
    return people.select("id", "chf_id", checks.mod10_error(F.col("chf_id")).alias("error_code"))


def audit_national_ids(reg: Registry, kind: str = "resident") -> DataFrame:
    people = current(reg.insuree).filter(F.col("national_id").isNotNull())
    return people.select("id", "national_id",
                         checks.national_id_error(F.col("national_id"), kind).alias("error_code"))


def _missing(name: str) -> Column:
    return F.col(name).isNull() | (F.col(name) == "")


def missing_field(config: RegistryConfig = DEFAULT_CONFIG) -> Column:
    """The first missing required field; empty text counts as missing, spaces do not."""
    if config.worker_mode:
        order = [("other_names", _missing("other_names")), ("last_name", _missing("last_name"))]
    else:
        order = [("dob", F.col("dob").isNull()), ("gender", _missing("gender")),
                 ("status", _missing("status"))]
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, test in order:
        expr = expr.when(test, F.lit(name))
    return expr


def audit_required_fields(reg: Registry, config: RegistryConfig = DEFAULT_CONFIG) -> DataFrame:
    people = current(reg.insuree)
    return (people.withColumn("missing_field", missing_field(config))
            .select("id", "missing_field", F.col("missing_field").isNull().alias("is_valid")))


def field_limits_audit(reg: Registry) -> DataFrame:
    """Every text in current people and households that is longer than its input field allows.

    Each table is scanned once, whatever the number of fields.
    """
    def table_part(name: str) -> DataFrame:
        fields = [F.when(too_long(name, f), F.struct(F.lit(f).alias("field"), F.char_length(f).alias("length"),
                                                     F.lit(limit).alias("max_length")))
                  for f, limit in FIELD_LIMITS[name].items()]
        return current(reg.table(name)).select(
            F.lit(name).alias("table_name"), "id", F.explode(F.array_compact(F.array(*fields))).alias("long")).select(
            "table_name", "id", "long.*")

    return table_part("insuree").unionByName(table_part("household"))


KNOWN_STATUSES = ("AC", "IN", "DE")


def status_rule_failed(people: DataFrame, current_reasons: DataFrame,
                       config: RegistryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds ``status`` (NULL read as AC) and ``rule_failed`` (first failing rule).

    ``current_reasons`` are the status reasons with ``validity_to`` NULL."""
    cur_reasons = current_reasons.select(
        F.col("id").alias("_reason"), F.col("status_type").alias("_reason_type"))
    status = F.coalesce(F.col("status"), F.lit("AC"))
    joined = (people.withColumn("status", status)
              .join(cur_reasons, (F.col("status_reason_id") == F.col("_reason"))
                    & (F.col("status") == F.col("_reason_type")), "left"))
    rule = F.when(~F.col("status").isin(*KNOWN_STATUSES), F.lit("unknown_status"))
    if config.photo_required:
        rule = rule.when(F.col("photo_id").isNull(), F.lit("photo_missing"))
    rule = rule.when(F.col("status").isin("IN", "DE") & F.col("_reason").isNull(), F.lit("wrong_reason"))
    if config.facility_mandatory:
        rule = rule.when(F.col("health_facility_id").isNull(), F.lit("facility_missing"))
    return joined.withColumn("rule_failed", rule).drop("_reason", "_reason_type")


def audit_status_rules(reg: Registry, config: RegistryConfig = DEFAULT_CONFIG) -> DataFrame:
    reasons = dimension(reg, "status_reason", current(reg.status_reason))
    checked = status_rule_failed(current(reg.insuree), reasons, config)
    return checked.select("id", "status", "rule_failed")


def registry_quality_summary(reg: Registry, config: RegistryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Failing current people per (check, code), over all audits at once.

    People are scanned once: each row yields the checks that it fails.
    """
    people = with_taken_flag(current(reg.insuree)).withColumn("missing_field", missing_field(config))
    people = status_rule_failed(people, dimension(reg, "status_reason", current(reg.status_reason)), config)
    number = number_error(F.col("chf_id"), F.col("taken"), config.numbers)
    national = F.when(F.col("national_id").isNotNull(), checks.national_id_error(F.col("national_id"), "resident"))
    codes = {"number": F.nullif(number, F.lit(0)).cast("string"), "required": F.col("missing_field"),
             "status": F.col("rule_failed"), "national_id": F.nullif(national, F.lit(0)).cast("string")}
    failed = [F.when(code.isNotNull(), F.struct(F.lit(name).alias("check_name"), code.alias("code")))
              for name, code in codes.items()]
    return (people.select(F.inline(F.array_compact(F.array(*failed))))
            .groupBy("check_name", "code").agg(F.count(F.lit(1)).alias("people")))


# Reference columns and the table whose id they name.  Area references ignore
# the legacy value 0.
REFERENCES = (
    ("insuree", "family_id", "household"),
    ("insuree", "photo_id", "insuree_photo"),
    ("household", "head_person_id", "insuree"),
    ("insuree_photo", "person_id", "insuree"),
    ("coverage", "person_id", "insuree"),
    ("coverage", "policy_id", "family_policy"),
    ("family_policy", "family_id", "household"),
    ("family_policy", "product_id", "product_plan"),
    ("family_policy", "officer_id", "enrollment_officer"),
    ("insuree_photo", "officer_id", "enrollment_officer"),
    ("policy_renewal", "person_id", "insuree"),
    ("household", "location_id", "area"),
    ("insuree", "current_village_id", "area"),
)


def orphan_references(reg: Registry) -> DataFrame:
    """Per reference column: non-NULL values, and those naming no row of any version.

    Values are counted per distinct value first (map-side), so a hot value
    such as one busy officer is one row in the shuffle; then one join against
    the union of all referenced ids settles every reference at once.
    """
    refs = None
    for table, column, target in REFERENCES:
        values = reg.table(table).filter(F.col(column).isNotNull())
        if target == "area":
            values = values.filter(F.col(column) != 0)
        part = values.select(F.lit(f"{table}.{column}").alias("reference"),
                             F.lit(target).alias("target"), F.col(column).cast("bigint").alias("value"))
        refs = part if refs is None else refs.unionByName(part)
    counted = refs.groupBy("reference", "target", "value").agg(F.count(F.lit(1)).alias("n"))
    targets = None
    for target in sorted({t for _, _, t in REFERENCES}):
        part = reg.table(target).select(F.lit(target).alias("target"), F.col("id").cast("bigint").alias("value"))
        targets = part if targets is None else targets.unionByName(part)
    known = targets.distinct().withColumn("_known", F.lit(True))
    joined = counted.join(known, ["target", "value"], "left")
    summary = joined.groupBy("reference").agg(
        F.sum("n").cast("bigint").alias("checked"),
        F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("missing"))
    names = reg.spark.createDataFrame([(f"{t}.{c}",) for t, c, _ in REFERENCES], "reference string")
    return (names.join(summary, "reference", "left")
            .select("reference", F.coalesce("checked", F.lit(0)).cast("bigint").alias("checked"),
                    F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing")))


def duplicate_coverage(reg: Registry) -> DataFrame:
    """(person, policy) pairs covered by two or more current coverage rows."""
    return (current(reg.coverage).groupBy("person_id", "policy_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
            .filter(F.col("copies") >= 2))
