"""Households that bring their head, enrolling a whole registry, field lengths, and
what a stream of changes stores and reports."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from kinroll.operators.audits import field_limits_audit
from kinroll.operators.changes.enroll import enroll_households
from tests.registry_rows import T0, make_registry
from tests.test_report_rules import household, person

AS_OF = dt.date(2025, 1, 1)
# History copies may be numbered far apart from live rows.
FAR_ID = 10 ** 12


def request(seq, kind, payload=None, **fields):
    # Made-up change requests.
    return {"request_id": f"r{seq}", "seq": seq, "ts": T0, "kind": kind, "status": 0, "target_uuids": [],
            "audit_user_id": 1, "client_change_id": f"c{seq}", "payload": payload and json.dumps(payload), **fields}


def head(number, **fields):
    return {"chf_id": number, "last_name": "New", "other_names": "Head", "gender": "F", "dob": "1980-05-06", **fields}


def test_enrolled_registry_refers_to_itself(spark):
    reg = make_registry(
        spark, household=[household(10, 1000, 101), household(20, 1000, 201), household(30, 1000, 301)],
        insuree=[person(i, i // 100 * 10, **{"gender": "F", "dob": dt.date(1990, 1, 1), **extra}) for i, extra in (
            (101, {"photo_id": 5}), (102, {"chf_id": "N201"}), (103, {"status": "DE"}), (201, {}), (202, {"email": "e" * 101}),
            (203, {"chf_id": None}), (301, {"dob": None}), (302, {}))],
        insuree_photo=[{"id": 5, "uuid": "f", "person_id": 101, "photo": "AAEC", "officer_id": 1, "date": dt.date(2024, 1, 1),
                        "validity_from": T0}])
    result = enroll_households(reg, AS_OF)
    assert {r.person_id: (r.outcome, r.photo_saved) for r in result.outcome.collect()} == {
        101: ("enrolled", True), 102: ("number_taken", False), 103: ("wrong_status", False), 201: ("enrolled", False),
        202: ("too_long", False), 203: ("enrolled", False), 301: ("missing", False), 302: ("no_household", False)}
    homes, people, photos = (result.extra[n].collect() for n in ("household", "insuree", "insuree_photo"))
    heads = {p.id: p for p in people if p.head}
    assert len(homes) == 2 and {h.head_person_id for h in homes} == set(heads)
    assert all(heads[h.head_person_id].family_id == h.id for h in homes)
    assert sorted(p.id for p in people) == [1, 2, 3] and {p.uuid for p in people} == {"p-101", "p-201", "p-203"}
    shown = next(p for p in people if p.uuid == "p-101")
    assert [(f.id, f.person_id) for f in photos] == [(shown.photo_id, shown.id)]
