"""Officer workload, coverage gaps and version timelines on tiny hand-built
registries, each with the odd rows the rules must handle."""

from __future__ import annotations

import datetime as dt

from kinroll.operators import summaries, versions
from tests.registry_rows import T0, make_registry
from tests.test_report_rules import household, person, photo, policy

CLOSED = dt.datetime(2024, 6, 1)


def officer(i, code, **extra):
    row = {"id": i, "uuid": f"o-{i}", "code": code, "last_name": f"Officer{i}", "other_names": "Test",
           "validity_from": T0}
    row.update(extra)
    return row


def coverage(i, person_id, policy_id, **extra):
    row = {"id": i, "person_id": person_id, "policy_id": policy_id, "audit_user_id": 1, "validity_from": T0}
    row.update(extra)
    return row


def test_workload_counts_current_rows_and_matches_hand_typed_codes(spark):
    reg = make_registry(
        spark,
        enrollment_officer=[officer(1, "E1"), officer(2, "E2"), officer(3, "E3"),
                            # a history copy repeats the live officer's code
                            officer(9, "E1", validity_to=CLOSED, legacy_id=1)],
        family_policy=[policy(1, 10, officer_id=1), policy(2, 10, officer_id=1, status=8),
                       policy(3, 11, officer_id=1), policy(4, 12, officer_id=1, validity_to=CLOSED),
                       policy(5, 12, officer_id=2, status=1), policy(6, 13, officer_id=None)],
        insuree_photo=[photo(1, 1, "a.jpg"), photo(2, 2, "b.jpg"), photo(3, 3, "c.jpg", validity_to=CLOSED),
                       photo(4, 4, "d.jpg", officer_id=2)],
        insuree=[person(1, 10, chf_id="111")],
        submitted_photo=[
            {"chf_id": "500", "officer_code": "e1 ", "photo_date": dt.date(2024, 1, 1)},
            {"chf_id": "500", "officer_code": "E1", "photo_date": dt.date(2024, 2, 1)},
            {"chf_id": "501", "officer_code": "E1", "photo_date": dt.date(2024, 2, 1)},
            {"chf_id": "111", "officer_code": "E1", "photo_date": dt.date(2024, 2, 1)},
            {"chf_id": None, "officer_code": "E2", "photo_date": dt.date(2024, 2, 1)},
            {"chf_id": "502", "officer_code": "X9", "photo_date": dt.date(2024, 2, 1)}])
    got = {r.officer_id: tuple(r)[1:] for r in summaries.officer_workload(reg).collect()}
    assert got == {1: ("E1", 2, 3, 2, 2, 2), 2: ("E2", 1, 1, 0, 1, 0), 3: ("E3", 0, 0, 0, 0, 0)}


def test_gaps_list_only_uncovered_members_of_active_policies(spark):
    reg = make_registry(
        spark,
        household=[household(1, 1000, 1), household(2, 1000, 4, validity_to=CLOSED)],
        insuree=[person(1, 1), person(2, 1), person(3, 1, validity_to=CLOSED), person(4, 2),
                 person(5, None)],
        family_policy=[policy(10, 1), policy(11, 1, status=8), policy(12, 2), policy(13, 1, validity_to=CLOSED)],
        coverage=[coverage(1, 1, 10), coverage(2, 2, 10, validity_to=CLOSED), coverage(3, 2, 11)])
    got = sorted((r.family_id, r.policy_id, r.person_id) for r in summaries.coverage_gaps(reg).collect())
    # person 2's only row on policy 10 is closed; person 3 is no longer current;
    # household 2 is closed; policy 11 is expired and policy 13 closed.
    assert got == [(1, 10, 2)]


def test_timeline_orders_versions_and_names_changed_columns(spark):
    def version(i, entity, **extra):
        same = {"chf_id": f"N{entity}", "last_name": f"Last{entity}", "other_names": f"Other{entity}"}
        return person(i, 10, **{**same, **extra})

    reg = make_registry(
        spark,
        insuree=[version(1, 1, phone="555", validity_from=dt.datetime(2021, 1, 1)),
                 version(7, 1, phone=None, validity_from=dt.datetime(2020, 1, 1),
                         validity_to=dt.datetime(2021, 1, 1), legacy_id=1),
                 version(8, 1, phone="555", validity_from=dt.datetime(2019, 1, 1),
                         validity_to=dt.datetime(2020, 1, 1), legacy_id=1, status="IN"),
                 # a history copy at the same instant as the live row comes first
                 version(2, 2, validity_from=dt.datetime(2021, 1, 1), status="AC"),
                 version(6, 2, family_id=11, validity_from=dt.datetime(2021, 1, 1),
                         validity_to=dt.datetime(2021, 1, 1), legacy_id=2, status="AC")])
    rows = versions.version_timeline(reg.insuree).orderBy("entity_id", "version").collect()
    got = [(r.entity_id, r.id, r.version, r.is_history, r.changed) for r in rows]
    assert got == [(1, 8, 1, True, []), (1, 7, 2, True, ["phone", "status"]), (1, 1, 3, False, ["phone"]),
                   (2, 6, 1, True, []), (2, 2, 2, False, ["family_id"])]
