"""Tables made for others: pseudonyms, the star schema and invented payments."""

import datetime as dt
import hashlib
import hmac
import math
from collections import Counter

import pytest

from paylake import jobs
from paylake.operators import cleaning, lifelike
from paylake.plans import pseudonyms, star_schema
from paylake.rules import DEFAULT_RULES
from paylake.schema import BUSINESS_COLUMNS
from paylake.sources.tables import DISPUTE_CASES, load, raw_payments

SECRET = b"a secret made up for this test"


def test_pseudonyms_join_as_the_ids_did(spark, odd, scratch):
    payments, cases = cleaning.process(raw_payments(spark, odd)), load(spark, odd, DISPUTE_CASES)
    paths = pseudonyms.publish_pseudonymised({"payments": payments, "cases": cases}, scratch, SECRET)
    written = {name: spark.read.parquet(path) for name, path in paths.items()}
    name = lambda kind, value: None if value is None else hmac.new(SECRET, f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()
    rename = lambda r: tuple(name(c, r[c]) if c in pseudonyms.ID_COLUMNS else repr(r[c]) for c in r.asDict())
    plain = lambda r: tuple(r[c] if c in pseudonyms.ID_COLUMNS else repr(r[c]) for c in r.asDict())
    assert Counter(map(plain, written["payments"].collect())) == Counter(map(rename, payments.collect()))
    assert Counter(map(plain, written["cases"].collect())) == Counter(map(rename, cases.collect()))
    long = pseudonyms.pseudonymise(cases, SECRET * 9).first()["transaction_id"]
    assert long == hmac.new(SECRET * 9, f"transaction_id:{cases.first()['transaction_id']}".encode(), hashlib.sha256).hexdigest()
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise(cases, b"short")


def test_star_joins_back_and_keeps_its_keys(spark, odd, scratch):
    processed = cleaning.process(raw_payments(spark, odd))
    half = processed.where("hour < 12 or hour is null")
    first = star_schema.publish_star(half, f"{scratch}/first")
    paths = star_schema.publish_star(processed, f"{scratch}/second")
    rows = lambda df: Counter(map(repr, df.collect()))
    assert rows(star_schema.joined_back(spark, paths)) == rows(processed)
    for name in star_schema.KEYS:
        assert not rows(spark.read.parquet(first[name])) - rows(spark.read.parquet(paths[name]))
    empty = star_schema.publish_star(processed.limit(0), f"{scratch}/empty")
    assert {r["rows"] for r in star_schema.table_rows(spark, empty).collect()} == {0}


def furthest(a: list, b: list) -> float:
    """The largest gap between the shares of two lists up to any value."""
    step, at = Counter(a), Counter(b)
    gap = most = 0.0
    for x in sorted(step | at):
        gap += step[x] / len(a) - at[x] / len(b)
        most = max(most, abs(gap))
    return most


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_invented_payments_behave_like_real_ones(spark, request, folder):
    data = request.getfixturevalue(folder)
    raw = raw_payments(spark, data)
    everything, real = raw.collect(), cleaning.process(raw).collect()
    made = jobs.lifelike_payments(spark, data)
    assert made.columns == list(BUSINESS_COLUMNS)
    rows = made.collect()
    n = len(real)
    assert len({r["transaction_id"] for r in rows} - {None}) == len(rows) == n
    for c in ("transaction_id", "customer_id"):
        assert not ({r[c] for r in rows} & {r[c] for r in everything}) - {None}
    place = lambda r: (r["timestamp"], r["merchant"] or "Unknown", r["amount"])
    assert not {place(r) for r in rows if r["timestamp"]} & {place(r) for r in everything}
    assert all(r["amount"] > 0 and round(r["amount"], 2) == r["amount"] for r in rows)

    def codes(r):
        at = r["timestamp"]
        return [r[c] for c in ("merchant", "currency", "payment_method", "country", "device", "category")] + [at and at.weekday(), at and at.hour]

    pairs = lambda rs: Counter((i, j, v[i], v[j]) for v in map(codes, rs) for i in range(8) for j in range(i))
    a, b = pairs(rows), pairs(real)
    assert max(abs(a[k] - b[k]) for k in a | b) <= (0.01 + 3 / math.sqrt(n)) * n
    for currency in {r["currency"] for r in real}:
        amounts = lambda rs: [r["amount"] for r in rs if r["currency"] == currency]
        assert furthest(amounts(rows), amounts(real)) <= 0.02 + 3 / math.sqrt(len(amounts(real)))
    sizes = lambda rs: list(Counter(r["customer_id"] for r in rs if r["customer_id"] is not None).values())
    assert furthest(sizes(rows), sizes(real)) <= 0.02


def test_inventing_again(spark, small):
    raw = raw_payments(spark, small)
    processed = cleaning.process(raw)
    once = lifelike.invent_payments(processed, raw, seed=1)
    again = lifelike.invent_payments(processed.repartition(7), raw, seed=1)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, again.collect()))
    third = lifelike.invent_payments(processed.limit(50), once, seed=1)
    assert third.join(once, "transaction_id").count() == 0
    assert lifelike.invent_payments(processed.limit(0), raw.limit(0)).count() == 0


def test_times_of_real_payments_are_drawn_again(spark, monkeypatch):
    hour = dt.datetime(2025, 3, 5, 14)
    # Made-up payments: every second one of the hour's seconds is taken.
    raw = spark.createDataFrame([(hour + dt.timedelta(seconds=s), "m", 5.0) for s in range(0, 3600, 2)] * 2, "timestamp timestamp_ntz, merchant string, amount double")
    made = spark.createDataFrame([(f"t{i}", hour, "m", 5.0, hour.date(), 0) for i in range(40)], "transaction_id string, timestamp timestamp_ntz, merchant string, amount double, _day date, _tries int")
    found = []
    for limit in (0, 1000):
        monkeypatch.setattr(lifelike, "BROADCAST_ROWS", limit)
        found.append(sorted((r["transaction_id"], r["timestamp"]) for r in lifelike._at_new_times(made, raw, 1, DEFAULT_RULES).collect()))
    assert found[0] == found[1] and len({i for i, _ in found[0]}) == len(found[0]) == 40
    assert all(t.replace(minute=0, second=0) == hour and t.second % 2 for _, t in found[0])
