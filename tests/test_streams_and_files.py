"""The change feed as a stream, and the photo and export sinks, checked by
reading their output back."""

from __future__ import annotations

import base64
import datetime as dt


def test_generated_registry_keeps_its_rules(spark, small_dir):
    from kinroll.operators.versions import current
    from kinroll.sources.generate import generate_registry
    from kinroll.sources.registry import load_registry

    reg, day = load_registry(spark, small_dir), dt.date(2025, 1, 1)
    tables = generate_registry(spark, reg, households=50, members=4, with_policy=True, seed=1, as_of=day)
    homes, people, policies = (tables[n].collect() for n in ("household", "insuree", "family_policy"))
    assert (len(homes), len(people), len(policies)) == (50, 250, 50)
    villages = {r.id for r in current(reg.area).filter("type = 'V'").collect()}
    by_id = {p.id: p for p in people}
    for home in homes:
        head = by_id[home.head_person_id]
        members = [p for p in people if p.family_id == home.id]
        assert home.location_id in villages and head.family_id == home.id and [p.id for p in members if p.head] == [head.id]
        assert {p.last_name for p in members} == {head.last_name}
        assert all(0 <= (day - p.dob).days // 365.2425 <= 105 for p in members)
    products, officers = ({r.id for r in current(reg.table(t)).collect()} for t in ("product_plan", "enrollment_officer"))
    assert all(p.product_id in products and p.officer_id in officers for p in policies)
    again = generate_registry(spark, reg, households=50, members=4, with_policy=True, seed=1, as_of=day)
    assert sorted(again["insuree"].collect()) == sorted(people)


def test_generate_job_writes_its_standard_number_of_households(spark, small_dir):
    from kinroll import jobs
    rows = {r["table_name"]: r["rows"] for r in jobs.generate_registry(spark, small_dir).collect()}
    assert rows == {"household": 1000, "insuree": 5000, "family_policy": 1000}
