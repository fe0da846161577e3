"""Report and search rules on tiny hand-built registries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kinroll.operators import  search
from kinroll.plans import reports
from tests.registry_rows import T0, hierarchy, make_registry

AS_OF = dt.date(2025, 1, 1)
CLOSED = dt.datetime(2024, 6, 1)


def person(i, family, **extra):
    row = {"id": i, "uuid": f"p-{i}", "family_id": family, "chf_id": f"N{i}", "last_name": f"Last{i}",
           "other_names": f"Other{i}", "head": False, "card_issued": True, "audit_user_id": 1,
           "validity_from": T0}
    row.update(extra)
    return row


def household(i, village, head, **extra):
    row = {"id": i, "uuid": f"h-{i}", "head_person_id": head, "location_id": village, "audit_user_id": 1,
           "validity_from": T0}
    row.update(extra)
    return row


def policy(i, family, **extra):
    row = {"id": i, "uuid": f"pol-{i}", "family_id": family, "product_id": 1, "officer_id": 1, "status": 2,
           "enroll_date": dt.date(2020, 1, 1), "start_date": dt.date(2020, 1, 1), "validity_from": T0}
    row.update(extra)
    return row


def photo(i, person_id, filename, **extra):
    row = {"id": i, "uuid": f"ph-{i}", "person_id": person_id, "filename": filename, "officer_id": 1,
           "date": dt.date(2020, 1, 1), "validity_from": T0}
    row.update(extra)
    return row


def test_missing_photos_tests_validity_after_the_outer_join(spark):
    reg = make_registry(
        spark, area=hierarchy(closed_village=1001),
        household=[household(1, 1000, 1), household(2, 1000, 6), household(3, 1001, 7)],
        insuree=[person(1, 1), person(2, 1), person(3, 1), person(4, 1), person(5, 1),
                 person(6, 2), person(7, 3)],
        insuree_photo=[photo(2, 2, "   "), photo(3, 3, "a.jpg", validity_to=CLOSED),
                       photo(4, 4, "b.jpg"), photo(5, 5, None, photo="aGVsbG8=")],
        family_policy=[policy(20, 2, validity_to=CLOSED)],
        enrollment_officer=[{"id": 1, "uuid": "o-1", "code": "O1", "last_name": "L", "other_names": "O",
                             "validity_from": T0}])
    rows = reports.missing_photos(reg, AS_OF).collect()
    # No photo row, a blank file name and an inline payload only: in.  Only a
    # closed photo, a current file, a household with only closed policies and
    # a closed village: out.  No policy at all: in, with no officer.
    assert sorted(r.chf_id for r in rows) == ["N1", "N2", "N5"]
    assert {(r.officer_code, r.officer_status) for r in rows} == {(None, "A")}


def test_enrolled_families_repeats_members_for_tied_latest_policies(spark):
    tie = dt.datetime(2021, 1, 1)
    reg = make_registry(
        spark, area=hierarchy(),
        household=[household(1, 1000, 1), household(2, 1000, 3)],
        insuree=[person(1, 1, head=True), person(2, 1), person(3, 2, head=True)],
        family_policy=[policy(10, 1, validity_from=tie, status=1), policy(11, 1, validity_from=tie, status=2),
                       policy(12, 1, validity_from=dt.datetime(2020, 1, 1))])
    rows = reports.enrolled_families(reg, dt.date(2019, 1, 1), dt.date(2021, 1, 1), 1000).collect()
    per_person = sorted((r.chf_id, r.policy_status) for r in rows)
    assert per_person == [("N1", "Active"), ("N1", "Idle"), ("N2", "Active"), ("N2", "Idle"), ("N3", None)]
    # The head flag is the household head's own flag, repeated for every member.
    assert {r.is_head for r in rows if r.chf_id in ("N1", "N2")} == {True}


def test_family_overview_keeps_soft_deleted_and_the_midnight_after(spark):
    reg = make_registry(
        spark, area=hierarchy(),
        household=[household(1, 1000, 1)],
        insuree=[person(1, 1, validity_from=dt.datetime(2023, 11, 5)),
                 person(2, 1, validity_from=dt.datetime(2023, 11, 6), validity_to=CLOSED),
                 person(3, 1, validity_from=dt.datetime(2023, 11, 7), legacy_id=1, validity_to=CLOSED),
                 person(4, 1, validity_from=dt.datetime(2024, 1, 1)),
                 person(5, 1, validity_from=dt.datetime(2024, 1, 1, 0, 0, 1))])
    rows = reports.family_overview(reg, dt.date(2023, 11, 1), dt.date(2023, 12, 31)).collect()
    assert sorted(r.chf_id for r in rows) == ["N1", "N2", "N4"]


def test_photos_due_flags_the_child_not_the_adult(spark):
    year_ago = dt.date(2023, 12, 1)
    reg = make_registry(
        spark,
        insuree=[person(1, 1, dob=dt.date(2015, 5, 5), photo_date=year_ago),
                 person(2, 1, dob=dt.date(1980, 5, 5), photo_date=year_ago),
                 person(3, 1, dob=dt.date(2015, 5, 5), photo_date=None)],
        insuree_photo=[photo(1, 1, "a"), photo(2, 2, "b")],
        policy_renewal=[{"id": 7, "uuid": "r-7", "person_id": 2, "renewal_date": AS_OF, "validity_from": T0}])
    assert [tuple(r) for r in reports.photos_due(reg, AS_OF).collect()] == [(7, 1)]


def test_one_and_the_same_member_meets_every_condition(spark):
    reg = make_registry(
        spark,
        household=[household(1, 1000, 1), household(2, 1000, 3)],
        insuree=[person(1, 1, gender="M"), person(2, 1, dob=dt.date(1950, 1, 1)),
                 person(3, 2, gender="M", dob=dt.date(1950, 1, 1)),
                 person(4, 2, gender="M", dob=dt.date(1950, 1, 1))])
    cond = (F.col("gender") == "M") & (F.col("dob") < F.lit(dt.date(1960, 1, 1)))
    assert [r.id for r in search.families_by_member(reg, cond).collect()] == [2]
