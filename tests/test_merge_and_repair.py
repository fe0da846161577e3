"""Merged people, matched photos, repaired histories and the research extract keep their promises."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from collections import Counter

from kinroll.operators.changes.merge import MOVED, merge_people
from kinroll.operators.changes.submitted import match_submitted_photos
from kinroll.operators.duplicates import duplicate_people
from kinroll.operators.eligibility import eligibility_check
from kinroll.operators.history import repaired_periods, versioned_tables, with_periods
from kinroll.operators.membership import research_extract
from kinroll.operators.versions import current, version_overlaps
from kinroll.sources.registry import load_registry
from tests.registry_rows import T0, frame, hierarchy, make_registry

AS_OF = dt.date(2025, 1, 1)


def day(n: int) -> dt.datetime:
    return dt.datetime(2021, 1, n)


def test_merging_moves_everything_and_keeps_heads(spark):
    # Made-up people: 2 and 3 repeat 1, and 3 heads a household.
    people = [{"id": i, "uuid": f"p{i}", "passport": "X1", "validity_from": T0} for i in (1, 2, 3)]
    reg = make_registry(
        spark, insuree=people, household=[{"id": 9, "head_person_id": 3}],
        coverage=[{"id": 1, "person_id": 2}, {"id": 2, "person_id": 2, "validity_to": T0}, {"id": 3, "person_id": 3}],
        insuree_photo=[{"id": 5, "person_id": 2}, {"id": 6, "person_id": 1}], policy_renewal=[{"id": 7, "person_id": 3}])
    result = merge_people(reg, duplicate_people(reg), AS_OF)
    assert sorted(map(tuple, result.outcome.collect())) == [(2, 1, "merged", 2, 1, 0), (3, 1, "is_head", 0, 0, 0)]
    tables = result.tables
    assert {r.id: r.person_id for r in tables["coverage"].collect()} == {1: 1, 2: 1, 3: 3}
    assert {r.id: r.person_id for r in tables["insuree_photo"].collect()} == {5: 1, 6: 1}
    assert [r.id for r in current(tables["insuree"]).orderBy("id").collect()] == [1, 3]


def test_merging_loses_no_row_and_ends(spark, mid_dir):
    reg = load_registry(spark, mid_dir)
    result = merge_people(reg, duplicate_people(reg), AS_OF)
    after = reg.with_tables(**result.tables)
    for name in (*MOVED, "insuree"):
        assert after.table(name).select("id").exceptAll(reg.table(name).select("id")).count() == 0
        assert after.table(name).count() == reg.table(name).count()
    merged = result.outcome.filter("outcome = 'merged'").count()
    assert merged and current(after.insuree).count() == current(reg.insuree).count() - merged
    again = merge_people(after, duplicate_people(after), AS_OF)
    assert again.outcome.filter("outcome = 'merged'").count() == 0


def test_matched_photos_keep_history_and_a_second_run_changes_nobody(spark):
    # Made-up people and numbers; 1 has a photo, 2 has none, 3 and 4 share a number.
    early, late = dt.date(2023, 1, 1), dt.date(2024, 1, 1)
    people = [{"id": i, "uuid": f"p{i}", "chf_id": n, "photo_id": p, "photo_date": d, "validity_from": T0}
              for i, n, p, d in [(1, "A", 5, early), (2, "B", None, None), (3, "C", None, None), (4, "C", None, None)]]
    officers = [{"id": 8, "code": "o"}, {"id": 7, "code": "o2"}, {"id": 6, "code": "gone", "validity_to": T0}]
    sent = [("A", "o", late), ("A", "o2", late), ("A", "o", late), ("B", "o", early), ("B", "gone", late), ("C", "o", late),
            (None, "o", late)]
    reg = make_registry(
        spark, insuree=people, enrollment_officer=officers,
        insuree_photo=[{"id": 5, "uuid": "f5", "person_id": 1, "date": early, "filename": "a.jpg", "validity_from": T0}],
        submitted_photo=[{"chf_id": n, "officer_code": o, "photo_date": d} for n, o, d in sent])
    result = match_submitted_photos(reg, AS_OF)
    assert sorted(map(tuple, result.outcome.collect())) == [(1, late, 7, early), (2, early, 8, None)]
    after = reg.with_tables(**result.tables)
    photos = {r.id: r for r in after.insuree_photo.collect()}
    holders = {r.id: r for r in current(after.insuree).collect()}
    assert len(photos) == 3 and len(holders) == 4 and after.insuree.count() == 6
    for person, when in ((1, late), (2, early)):
        photo = photos[holders[person].photo_id]
        assert (photo.person_id, photo.date, photo.validity_to) == (person, when, None)
        assert holders[person].photo_date == when
    assert [(r.date, r.filename) for r in photos.values() if r.legacy_id == 5] == [(early, "a.jpg")]
    assert match_submitted_photos(after, AS_OF).outcome.count() == 0


def test_later_versions_win_and_earlier_ones_resume(spark):
    spans = [(1, None, 1, None), (2, 1, 3, 5), (3, 1, 4, 9), (4, 1, 4, 4), (5, 1, 3, 5), (6, None, 2, 4), (7, 6, 6, 8)]
    people = frame(spark, "insuree", [{"id": i, "uuid": str(i), "legacy_id": of, "validity_from": day(a),
                                       "validity_to": b and day(b)} for i, of, a, b in spans])
    periods = repaired_periods({"insuree": people})
    got = sorted((r.version_id, r.valid_from.day, r.valid_to and r.valid_to.day) for r in periods.collect())
    assert got == [(1, 1, 3), (1, 9, None), (3, 4, 9), (5, 3, 4), (6, 2, 4), (7, 6, 8)]
    repaired = with_periods(people, periods)
    assert version_overlaps(repaired).count() == 0
    assert repaired.select("id").distinct().count() == repaired.select("uuid").distinct().count() == len(got)
    # The current row keeps its id, and its earlier period is now a history copy.
    assert [r.id for r in current(repaired).collect()] == [1]
    assert repaired.filter("legacy_id = 1 AND id > 7").count() == 1
    times = "entity_id", "valid_from", "valid_to"
    again = repaired_periods({"insuree": repaired}).select(*times)
    assert sorted(map(str, again.collect())) == sorted(map(str, periods.select(*times).collect()))


def test_no_version_overlaps_after_repair(spark, data_root):
    for name, table in versioned_tables(load_registry(spark, f"{data_root}/odd")).items():
        assert version_overlaps(with_periods(table, repaired_periods({name: table}))).count() == 0, name


def test_research_groups_are_never_small(spark, mid_dir):
    reg = load_registry(spark, mid_dir)
    rows = research_extract(reg, dt.date(2024, 12, 31), b"secret", 10).collect()
    sizes = Counter((r.region_id, r.gender, r.birth_decade) for r in rows)
    assert rows and min(sizes.values()) >= 10
    assert len({r.person_key for r in rows}) == len(rows)
    covered = {r.person_id for r in current(reg.coverage).filter(
        "effective_date <= DATE'2024-12-31' AND coalesce(expiry_date >= DATE'2024-12-31', true)").collect()}
    key = hashlib.sha256(b"secret").digest()
    people = {hmac.new(key, str(r.id).encode(), "sha256").hexdigest(): r for r in current(reg.insuree).collect()}
    for row in rows:
        person = people.pop(row.person_key)
        assert (row.gender, row.insured) == (person.gender, person.id in covered)
        assert row.birth_decade in (None, person.dob and person.dob.year // 10 * 10)


def test_research_generalises_before_it_leaves_out(spark):
    # Made-up people: three born in the seventies, one in the eighties, one without a date, one man.
    born = [(1970, "F"), (1975, "F"), (1979, "F"), (1980, "F"), (None, "F"), (1970, "M")]
    people = [{"id": i, "gender": g, "dob": y and dt.date(y, 1, 1), "current_village_id": 1000} for i, (y, g) in enumerate(born)]
    reg = make_registry(spark, insuree=people, area=hierarchy())
    rows = research_extract(reg, AS_OF, b"s", 2).collect()
    assert Counter((r.region_id, r.gender, r.birth_decade) for r in rows) == {(1, "F", 1970): 3, (1, "F", None): 2}


def test_eligibility_follows_the_number_of_the_day(spark):
    # Made-up numbers: person 1 gave up number A on the 10th, when person 2 got it.
    people = [{"id": 1, "chf_id": "B", "validity_from": day(10)},
              {"id": 3, "legacy_id": 1, "chf_id": "A", "validity_from": day(1), "validity_to": day(10)},
              {"id": 2, "chf_id": "A", "validity_from": day(10)}, {"id": 4, "chf_id": "D", "validity_from": day(1)},
              {"id": 5, "chf_id": "D", "validity_from": day(1)}, {"id": 6, "chf_id": "999999999", "validity_from": day(1)}]
    cover = [{"id": i, "person_id": 1, "policy_id": p, "validity_from": day(1), "effective_date": a, "expiry_date": b}
             for i, (p, a, b) in enumerate([(8, day(2).date(), day(9).date()), (7, day(9).date(), None), (7, day(9).date(), None),
                                            (6, None, None)])]
    visits = [("A", 9), ("A", 9), ("A", 10), ("B", 10), ("A", 1), ("D", 5), ("999999999", 5), (None, 5)]
    asked = spark.createDataFrame([(n, day(d).date()) for n, d in visits], "chf_id string, visit_date date")
    got = {(r.chf_id, r.visit_date.day): (r.outcome, r.person_id, r.policy_ids) for r in
           eligibility_check(make_registry(spark, insuree=people, coverage=cover), asked).collect()}
    assert got == {("A", 9): ("covered", 1, [7, 8]), ("A", 10): ("not_covered", 2, []), ("B", 10): ("covered", 1, [7]),
                   ("A", 1): ("not_covered", 1, []), ("D", 5): ("ambiguous", None, []),
                   ("999999999", 5): ("unknown", None, []), (None, 5): ("unknown", None, [])}
