"""Drift of deliveries against a plain comparison of each file with all earlier rows."""

import datetime as dt
import random
from collections import Counter

import pytest

from paylake.operators.drift import CODES, delivery_drift
from paylake.schema import DELIVERED_SCHEMA
from paylake.sources.tables import raw_payments


def plain(rows):
    """(file, column) -> distance and the margin by which a shift is beyond its limit."""
    arrival = {}
    for r in rows:
        arrival[r.source_file] = min(arrival.get(r.source_file, r.ingested_at), r.ingested_at)
    out = {}
    for name, at in arrival.items():
        own, before = [r for r in rows if r.source_file == name], [r for r in rows if arrival[r.source_file] < at]
        n, m = len(own), len(before)
        for column in (*CODES, "amount"):
            if not m:
                out[name, column] = (None, -1)
                continue
            mine, theirs = ([r[column] for r in part] for part in (own, before))
            if column == "amount":
                real = lambda values: sorted(v for v in values if v is not None and v < float("inf"))
                mine, theirs = real(mine), real(theirs)
                pairs, i, j = [], 0, 0
                for x in sorted({*mine, *theirs}):
                    while i < len(mine) and mine[i] <= x:
                        i += 1
                    while j < len(theirs) and theirs[j] <= x:
                        j += 1
                    pairs.append((i / n, j / m))
            else:
                a, b = Counter(mine), Counter(theirs)
                pairs = [(a[v] / n, b[v] / m) for v in {*a, *b}]
            r = 1 / n + 1 / m
            beyond = lambda p, q, s: abs(p - q) - 0.02 - 5 * (s * (1 - s) * r) ** 0.5 - 5 * r
            out[name, column] = (max((abs(p - q) for p, q in pairs), default=0), max((beyond(p, q, (p * n + q * m) / (n + m)) for p, q in pairs), default=-1))
    return out


def check(raw):
    want, found = plain(raw.collect()), {(r["source_file"], r["column_name"]): r for r in delivery_drift(raw).collect()}
    assert want.keys() == found.keys()
    for key, (distance, margin) in want.items():
        got = found[key]
        assert (got["distance"] is None) == (distance is None), key
        assert distance is None or abs(got["distance"] - distance) <= 0.01, key
        assert abs(margin) <= 0.01 or got["drifted"] == (margin > 0), key
    return found


def test_files_of_a_table(spark, odd):
    raw = raw_payments(spark, odd)
    first = [r[0] for r in raw.groupBy("source_file").agg({"ingested_at": "min"}).orderBy("min(ingested_at)", "source_file").limit(60).collect()]
    check(raw.where(raw["source_file"].isin(first)))


@pytest.fixture(scope="module")
def shifted(spark):
    rng, rows = random.Random(8), []
    for day in range(12):
        for part in range(2):
            for i in range(400):
                amount = rng.choice([rng.lognormvariate(3, 1), 9.99, None, float("nan"), float("inf"), -5.0])
                if day == 9 and amount is not None:
                    amount *= 3
                currency = rng.choice(["EUR", "USD", None]) if (day, part) != (7, 1) else "USD"
                merchant = f"shop {int(rng.random() ** 3 * 300)}" if day != 10 else "new shop"
                at = dt.datetime(2025, 3, 1 + day, 8 + 3 * part, tzinfo=dt.timezone.utc)
                rows.append((f"t{day}{part}{i}", "c", None, merchant, amount, currency, "Card", "NL", "Mobile", "Food", f"f{day:02}{part}", at))
    return spark.createDataFrame(rows, DELIVERED_SCHEMA)


def test_planted_shifts_are_named_and_ordinary_files_are_not(shifted):
    drifted = {key for key, r in check(shifted).items() if r["drifted"]}
    assert drifted == {("f071", "currency"), ("f090", "amount"), ("f091", "amount"), ("f100", "merchant"), ("f101", "merchant")}
    assert delivery_drift(shifted.limit(0)).collect() == []
