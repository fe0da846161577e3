"""Declared schemas of the registry tables.  Files are never schema-inferred."""

from __future__ import annotations

import re

from pyspark.sql import types as T

_VERSION = [
    T.StructField("validity_from", T.TimestampNTZType()),
    T.StructField("validity_to", T.TimestampNTZType()),
    T.StructField("legacy_id", T.LongType()),
]


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "smallint": T.ShortType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,2)": T.DecimalType(18, 2),
}


def _struct(spec: str, versioned: str = "") -> T.StructType:
    fields = []
    for part in re.split(r",\s(?=[a-z_]+\s)", spec):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    if versioned == "full":
        fields += _VERSION
    elif versioned == "no_legacy":
        fields += _VERSION[:2]
    elif versioned == "from_only":
        fields += _VERSION[:1]
    return T.StructType(fields)


AREA = _struct("id bigint, uuid string, code string, name string, type string, parent_id bigint", "full")
PRODUCT_PLAN = _struct(
    "id bigint, uuid string, code string, name string, max_members int, lump_sum decimal(18,2)",
    "no_legacy")
STATUS_REASON = _struct("id smallint, label string, code string, status_type string", "no_legacy")
ENROLLMENT_OFFICER = _struct(
    "id bigint, uuid string, code string, last_name string, other_names string, location_id bigint,"
    " works_to timestamp_ntz", "full")
HOUSEHOLD = _struct(
    "id bigint, uuid string, head_person_id bigint, location_id bigint, poverty boolean,"
    " family_type string, address string, is_offline boolean, ethnicity string,"
    " confirmation_no string, confirmation_type string, audit_user_id int, json_ext string", "full")
INSUREE = _struct(
    "id bigint, uuid string, family_id bigint, chf_id string, last_name string, other_names string,"
    " gender string, dob date, head boolean, marital string, passport string, national_id string,"
    " phone string, email string, current_address string, geolocation string,"
    " current_village_id bigint, photo_id bigint, photo_date date, card_issued boolean,"
    " relationship_id smallint, profession_id smallint, education_id smallint, type_of_id string,"
    " health_facility_id bigint, offline boolean, status string, status_date date,"
    " status_reason_id smallint, audit_user_id int, json_ext string", "full")
INSUREE_PHOTO = _struct(
    "id bigint, uuid string, person_id bigint, chf_id string, folder string, filename string,"
    " photo string, officer_id bigint, date date, audit_user_id int", "full")
FAMILY_POLICY = _struct(
    "id bigint, uuid string, family_id bigint, product_id bigint, officer_id bigint, status int,"
    " enroll_date date, start_date date, effective_date date, expiry_date date, offline boolean,"
    " value decimal(18,2)", "full")
COVERAGE = _struct(
    "id bigint, person_id bigint, policy_id bigint, enrollment_date date, start_date date,"
    " effective_date date, expiry_date date, offline boolean, audit_user_id int", "no_legacy")
SUBMITTED_PHOTO = _struct("chf_id string, officer_code string, photo_date date")
POLICY_RENEWAL = _struct(
    "id bigint, uuid string, person_id bigint, policy_id bigint, renewal_date date", "from_only")
CHANGE_REQUEST = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()),
    T.StructField("client_change_id", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("person_uuid", T.StringType()),
    T.StructField("family_uuid", T.StringType()),
    T.StructField("target_uuids", T.ArrayType(T.StringType())),
    T.StructField("cancel_policies", T.BooleanType()),
    T.StructField("delete_members", T.BooleanType()),
    T.StructField("payload", T.StringType()),
    T.StructField("audit_user_id", T.IntegerType()),
])
# Link tables written by the change jobs: which change request touched which entity.
PERSON_CHANGE = _struct("request_id string, client_change_id string, person_id bigint")
FAMILY_CHANGE = _struct("request_id string, client_change_id string, family_id bigint")
RENEWAL_DETAIL = _struct("renewal_id bigint, person_id bigint, audit_user_id int", "no_legacy")
# The stored code lists; they are read by code alone and not part of a registry load.
CODE_ENTRY = T.StructType([
    T.StructField("id", T.LongType()),
    *[T.StructField(name, T.StringType()) for name in ("list", "code", "label", "alt_language")],
    T.StructField("sort_order", T.IntegerType()),
])

TABLES: dict[str, T.StructType] = {
    "area": AREA,
    "product_plan": PRODUCT_PLAN,
    "status_reason": STATUS_REASON,
    "enrollment_officer": ENROLLMENT_OFFICER,
    "household": HOUSEHOLD,
    "insuree": INSUREE,
    "insuree_photo": INSUREE_PHOTO,
    "family_policy": FAMILY_POLICY,
    "coverage": COVERAGE,
    "submitted_photo": SUBMITTED_PHOTO,
    "policy_renewal": POLICY_RENEWAL,
    "change_request": CHANGE_REQUEST,
}

# Dimensions whose size does not grow with the registry: 12 regions down to
# about two thousand villages, a few hundred products, a handful of reasons.
# Only these are broadcast by hint; everything else is left to adaptive
# execution, which measures sizes at run time.
FIXED_SIZE_TABLES = frozenset({"area", "product_plan", "status_reason"})
