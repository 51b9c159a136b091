"""Readmissions, hospital census and products bought together against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from ingot.plans import admissions, baskets, patients
from ingot.sources.schemas import HEART_DATA

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def stays(spark):
    """Made-up stays: same-day ones, overlaps, repeats, and one record number on half of the rows."""
    draw = random.Random(2)
    rows = []
    for i in range(300):
        start = dt.date(2018, 1, 1) + DAY * draw.randrange(400)
        rows.append((str(i), draw.choice(["a", "b", "c", "d", "shared", "shared"]), start, start + DAY * draw.choice([0, 0, 1, 3, 90])))
    return rows


def test_previous_discharges_equal_brute_force(spark, stays):
    got = {r.sno: tuple(r)[3:] for r in admissions.previous_discharges(spark.createDataFrame(stays, "sno string, mrd_no string, doa date, dod date")).collect()}
    for sno, patient, doa, _ in stays:
        last = max((dod for other, p, _, dod in stays if other != sno and p == patient and dod <= doa), default=None)
        since = (doa - last).days if last else None
        assert got[sno] == (last, since, since is not None and since <= 30)


def test_census_equals_brute_force(spark, stays):
    got = {r.day: tuple(r)[1:] for r in admissions.census(spark.createDataFrame(stays, "sno string, mrd_no string, doa date, dod date")).collect()}
    first, last = min(s[2] for s in stays), max(s[3] for s in stays)
    assert sorted(got) == [first + DAY * i for i in range((last - first).days + 1)]
    for day, figures in got.items():
        inside = {p for _, p, doa, dod in stays if doa <= day <= dod}
        assert figures == (len(inside), sum(s[2] == day for s in stays), sum(s[3] == day for s in stays))


def test_census_without_stays_is_empty(spark):
    assert admissions.census(spark.createDataFrame([], "sno string, mrd_no string, doa date, dod date")).collect() == []


def test_typed_admissions_and_duplicates(spark):
    base = {f.name: None for f in HEART_DATA.fields} | {"mrd_no": "7", "doa": "1/2/2018", "dod": "1/3/2018"}
    rows = [
        base | {"sno": "2", "hb": " 11.5 ", "bnp": "EMPTY", "dm": "1", "htn": "x"},
        base | {"sno": "10", "hb": "", "dm": "0", "doa": "1/2/2018"},
        base | {"sno": "3", "dod": None, "doa": "13/1/2018"},
        base | {"sno": "4", "dod": None, "doa": "13/1/2018"},
    ]
    df = spark.createDataFrame([tuple(r[f.name] for f in HEART_DATA.fields) for r in rows], HEART_DATA)
    flags = {r.sno: r.duplicate_status for r in admissions.duplicate_flags(df).collect()}
    assert flags == {"10": "Unique", "2": "Duplicate", "3": "Unique", "4": "Duplicate"}  # '10' comes before '2' as text
    typed = {r.sno: r for r in admissions.typed_admissions(df).collect()}
    assert set(typed) == {"10", "3"}
    assert (typed["10"].doa, typed["10"].hb, typed["10"].dm) == (dt.date(2018, 1, 2), None, False)
    assert typed["3"].doa is None
    one = admissions.typed_admissions(df.where("sno = '2'")).first()
    assert (one.hb, one.bnp, one.dm, one.htn) == (11.5, None, True, None)


def test_readmission_cohort_by_hand(spark, scratch):
    spark.createDataFrame([("a", 50, "Yes"), ("b", 40, "Yes"), ("c", 30, "No"), ("d", None, "Yes")], "patient_id string, age int, readmis string").write.parquet(f"{scratch}/patient.parquet")
    conditions = ["services", *patients.CONDITION_COLUMNS]
    pain = {"a": "Yes", "b": "Yes", "c": "Yes", "d": "Yes", "e": "Yes"}
    rows = [(p, *(value if c == "back_pain" else "No" for c in conditions)) for p, value in pain.items()]
    spark.createDataFrame(rows, ["patient_id", *conditions]).write.parquet(f"{scratch}/medical_services.parquet")
    assert [tuple(r) for r in patients.readmission_cohort(spark, scratch).collect()] == [("b", 40, "Yes", "Yes"), ("a", 50, "Yes", "Yes"), ("d", None, "Yes", "Yes")]


@pytest.mark.parametrize("block", [3, 256])
def test_pairs_equal_brute_force(spark, block):
    draw = random.Random(9)
    orders = {f"o{i}": [draw.choice("aAbBcdé ") + draw.choice("xy") for _ in range(draw.randint(1, 5))] for i in range(60)}
    orders["large"] = [f"p{i % 40}" for i in range(90)] + ["ax", "by"]
    lines = [(order, product) for order, products in orders.items() for product in products]
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in baskets.bought_together(spark.createDataFrame(lines, "o string, p string"), "o", "p", block).collect()}
    single = Counter(p for products in orders.values() for p in set(products))
    both = Counter(pair for products in orders.values() for pair in combinations(sorted(set(products)), 2))
    assert got == {(a, b): (n, single[a], single[b], pytest.approx(n * len(orders) / (single[a] * single[b]))) for (a, b), n in both.items()}
