"""Later deliveries: changes of sales lines, and the next staffing report."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from ingot.plans import staffing
from ingot.sources.extracts import Extracts


def test_delivery_replaces_restated_years_and_completes_controls(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    extracts = Extracts(spark, folder)
    merged = staffing.merge_staffing_delivery(spark, folder, scratch)
    report = staffing.clean_staffing_rows(extracts["hospital_staffing"]).collect()
    delivery = staffing.clean_staffing_rows(extracts["staffing_delivery"]).collect()
    restated = {(r.facility_number, r.year) for r in delivery}
    names = extracts["hospital_staffing"].columns
    rows = [r.asDict() for r in report if (r.facility_number, r.year) not in restated]
    rows += [{name: None for name in names} | r.asDict() for r in delivery]
    votes = defaultdict(Counter)
    for r in rows:
        if r["type_of_control"] is not None:
            votes[r["facility_number"]][r["type_of_control"]] += 1
    best = {facility: min(found, key=lambda c: (-found[c], c)) for facility, found in votes.items() if facility is not None}
    expected = Counter(tuple((r | {"type_of_control": r["type_of_control"] or best.get(r["facility_number"])})[n] for n in names) for r in rows)
    found = merged.collect()
    assert merged.columns == [*names, "similar_control"]
    assert Counter(tuple(r)[:-1] for r in found) == expected
    controls = {c for counts in votes.values() for c in counts}
    for r in found:
        open_control = r.type_of_control is None and r.facility_number is not None
        assert (r.similar_control in controls) if open_control else r.similar_control is None
    assert any(r.similar_control for r in found)
