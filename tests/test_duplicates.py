"""People registered more than once are grouped through any chain of shared numbers."""

from __future__ import annotations

from collections import defaultdict

from kinroll.operators.duplicates import IDENTITY_COLUMNS, duplicate_people
from kinroll.operators.versions import current
from kinroll.sources.registry import load_registry
from tests.registry_rows import T0, make_registry


def grouped(rows) -> dict[int, tuple[int, int]]:
    return {r.id: (r.group_id, r.group_size) for r in rows}


def test_chains_of_shared_numbers(spark):
    # Made-up people and identity numbers.
    rows = [{"id": 1, "chf_id": "11 11"}, {"id": 2, "chf_id": "1111", "national_id": "ab9"},
            {"id": 3, "national_id": "\tAB9\n", "passport": "P"}, {"id": 4, "passport": "p"},
            {"id": 5, "chf_id": "999999999"}, {"id": 6, "chf_id": "999999999", "passport": " "},
            {"id": 7, "passport": ""}, {"id": 8, "national_id": "1111"}, {"id": 9, "passport": "É"},
            {"id": 10, "passport": "é"}, {"id": 11, "chf_id": "1111", "validity_to": T0}]
    found = duplicate_people(make_registry(spark, insuree=rows)).collect()
    assert grouped(found) == {i: (1, 4) for i in (1, 2, 3, 4)}
    assert duplicate_people(make_registry(spark)).count() == 0


def test_groups_equal_those_of_a_plain_search(spark, mid_dir):
    reg = load_registry(spark, mid_dir)
    holders, numbers_of = defaultdict(set), {}
    for row in current(reg.insuree).select("id", *IDENTITY_COLUMNS).collect():
        values = [(c, "".join(row[c].split()).lower()) for c in IDENTITY_COLUMNS if row[c]]
        numbers_of[row.id] = [v for v in values if v[1] and v != ("chf_id", "999999999")]
        for value in numbers_of[row.id]:
            holders[value].add(row.id)
    want, seen = {}, set()
    for person in sorted(numbers_of):
        group, waiting = set(), [person]
        while waiting:
            one = waiting.pop()
            if one not in seen:
                seen.add(one)
                group.add(one)
                waiting += [other for value in numbers_of[one] for other in holders[value]]
        if len(group) > 1:
            want |= {one: (person, len(group)) for one in group}
    assert want and grouped(duplicate_people(reg).collect()) == want
