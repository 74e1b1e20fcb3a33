"""Misspelt merchants, merchant baskets and double bookings against plain Python."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

from paylake import jobs
from paylake.operators import baskets, cleaning, double_booking
from paylake.operators.double_booking import double_bookings
from paylake.operators.misspellings import meant_names, one_edit
from paylake.sources.tables import raw_payments


def edits(name, letters):
    cuts = [(name[:i], name[i:]) for i in range(len(name) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return (out | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}) - {name}


def plain_meant(names, times=100, apart=()):
    out = {}
    for name, n in names.items():
        now = name
        while True:
            more = [x for x in names if x not in apart and now not in apart and names[x] >= times * names[now] and one_edit(now, x)]
            if not more:
                break
            now = min(more, key=lambda x: (-names[x], x))
        out[name] = (n, now)
    return out


def test_one_edit():
    letters = "abé\U0001f600"
    words = ["".join(w) for n in range(5) for w in itertools.product(letters[:3], repeat=n)]
    for word in words:
        near = edits(word, letters)
        assert {w for w in words if one_edit(word, w)} == near & set(words)


def test_names_meant(spark):
    # Made-up names: typing errors of errors, ties, and the placeholder.
    names = {"amazon": 2_000_000, "amazno": 3, "amazn": 300, "amaz": 1, "amazone": 40_000, "lidl": 900, "lidi": 9, "aldi": 900, "liddl": 9, "lido": 10, "unknown": 90_000, "unknwn": 2, "a": 1, "b": 500, "": 1, "é": 1}
    rng = random.Random(2)
    names |= {"".join(rng.choices("ab", k=rng.randint(1, 6))): 10 ** rng.randint(0, 6) for _ in range(60)}
    frame = spark.createDataFrame(list(names.items()), "name string, transactions long")
    got = {r["name"]: (r["transactions"], r["merchant"]) for r in meant_names(frame, apart=("unknown",)).collect()}
    assert got == plain_meant(names, apart=("unknown",))
    assert got["amaz"][1] == "amazon" and got["unknwn"][1] == "unknwn"
    assert meant_names(frame.limit(0)).collect() == []


def test_merchants_of_a_table(spark, odd):
    rows = {r["name"]: (r["transactions"], r["merchant"]) for r in jobs.misspelt_merchant_names(spark, odd).collect()}
    assert rows == plain_meant({name: n for name, (n, _) in rows.items()}, apart=("unknown",))


def test_merchant_sets_are_counted_exactly(spark, small):
    processed = cleaning.process(raw_payments(spark, small))
    found = {tuple(r["merchants"]): r for r in baskets.merchants_together(processed, support=0.03, at_least=4).collect()}
    customers = defaultdict(set)
    for r in processed.select("customer_id", "merchant").collect():
        if r["customer_id"] is not None and r["merchant"] != "Unknown":
            customers[r["customer_id"]].add(r["merchant"])
    every, single = len(customers), Counter(m for b in customers.values() for m in b)
    enough = lambda n: n >= 4 and 100 * n >= 3 * every
    common = sorted(m for m, n in single.items() if enough(n))
    want, level = {}, [(m,) for m in common]
    while level:
        level = [s + (m,) for s in level for m in common if m > s[-1]]
        counts = {s: sum(set(s) <= b for b in customers.values()) for s in level}
        level = [s for s in level if enough(counts[s])]
        want |= {s: counts[s] for s in level}
    assert want and {s: r["customers"] for s, r in found.items()} == want
    for s, r in found.items():
        chance = 1.0
        for m in s:
            chance *= single[m] / every
        assert abs(r["support"] - want[s] / every) < 1e-12 and abs(r["lift"] * chance / r["support"] - 1) < 1e-9
    assert baskets.merchants_together(processed.limit(0)).collect() == []


def test_sets_of_many_equal_and_unequal_baskets(spark):
    rng = random.Random(5)
    held = [tuple(range(9))] * 300 + [tuple(x for x in range(12) if rng.random() < 0.6) for _ in range(60)] + [(3,), ()] * 20
    frame = spark.createDataFrame([(list(b),) for b in held], "items array<int>")
    want = Counter(s for b in held for n in range(1, len(b) + 1) for s in itertools.combinations(b, n))
    for needed in (20, 301):
        got = [(tuple(r["items"]), r["customers"]) for r in baskets.frequent_sets(frame, needed).collect()]
        assert len(got) == len(dict(got)) and dict(got) == {s: n for s, n in want.items() if n >= needed}


def test_only_payments_with_another_one_near_are_compared(spark):
    days = {"a": [1], "b": [1, 1], "c": [1, 2], "d": [1, 3], "e": [1, 5, 6]}
    rows = [(customer, "m", dt.date(2025, 1, day)) for customer, own in days.items() for day in own]
    kept = double_booking._with_company(spark.createDataFrame(rows, "customer_id string, merchant string, day date")).collect()
    assert sorted((r["customer_id"], r["day"].day) for r in kept) == [("b", 1), ("b", 1), ("c", 1), ("c", 2), ("e", 5), ("e", 6)]


def test_limits_of_double_bookings(spark):
    at = dt.datetime(2025, 3, 29, 23, 59)
    rows = [
        ("a", 100.0, at), ("b", 99.0, at + dt.timedelta(hours=24)), ("c", 98.99, at), ("d", 100.0, at + dt.timedelta(hours=24, seconds=1)),
        ("e", 0.0, at), ("f", 0.0, at), ("g", 0.01, at), ("a", 100.0, at), (None, 100.0, at), ("h", 100.0, None),
    ]
    frame = spark.createDataFrame([("c", "m", *r) for r in rows], "customer_id string, merchant string, transaction_id string, amount_eur double, timestamp timestamp_ntz")
    got = Counter((r["first_transaction_id"], r["second_transaction_id"]) for r in double_bookings(frame).collect())
    assert got == {("a", "b"): 2, ("c", "b"): 1, ("b", "d"): 1, ("e", "f"): 1}
