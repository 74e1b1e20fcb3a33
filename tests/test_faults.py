"""Values at the edges: long fields, line breaks, clock changes, rare values and short histories."""

import datetime as dt
import random

from pyspark.sql import functions as F

from paylake.functions.calendar import ntz_epoch_micros
from paylake.operators import cleaning, sketches
from paylake.rules import Rules
from paylake.sources.tables import raw_payments


def test_skipped_clock_times_are_read_as_utc(spark):
    at = spark.sql("SELECT timestamp_ntz'2025-03-30 02:30:01.000007' AS t UNION ALL SELECT timestamp_ntz'1969-12-31 23:59:59' ")
    want = dt.datetime(2025, 3, 30, 2, 30, 1, 7, tzinfo=dt.timezone.utc)
    assert [r[0] for r in at.select(ntz_epoch_micros(F.col("t"))).collect()] == [int(want.timestamp()) * 1_000_000 + 7, -1_000_000]


def test_weekend_days_follow_the_rules(spark, small):
    found = cleaning.process(raw_payments(spark, small), Rules(weekend_days=("Friday",)))
    assert {r[0] for r in found.where("is_weekend").select("day_of_week").distinct().collect()} == {"Friday"}


def test_values_with_a_tiny_share_are_found(spark):
    df = spark.range(40_000).select(F.when(F.col("id") < 3, 0).otherwise(F.col("id")).alias("v"))
    assert [tuple(r) for r in sketches.heavy_hitters(df, "v", 3 / 40_000).collect()] == [(0, 3)]
