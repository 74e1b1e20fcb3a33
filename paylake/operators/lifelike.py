"""Invented payments that behave like real ones, made by swapping parts between real payments.

An invented payment keeps how one real payment was made: merchant, currency, payment method, country,
device, category, weekday and hour. Its customer, amount and week come from three other payments in the same
currency and country, and its minute is drawn. Shares of values, and of pairs of them, thus stay those of the
real table, as do amounts per currency, payments per customer and each customer's countries. Customers get
new ids, and what one customer of the result does was never done by one real customer.

Payments are dealt to blocks of bounded size by a hash, and parts are swapped inside a block. One shuffle
does it, whatever values are frequent.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylake.functions.hashing import bounded
from paylake.rules import DEFAULT_RULES, Rules
from paylake.schema import BUSINESS_COLUMNS
from paylake.sources.storage import materialize

#: Payments in a block: one task sorts a block, and swaps need choice within each currency and country.
ROWS_PER_BLOCK = 20_000
#: Invented payments that are sent to every task to look for real ones at the same time.
BROADCAST_ROWS = 100_000


def _unused_prefix(raw: DataFrame) -> str:
    """A prefix that no id of ``raw`` has, also if ``raw`` was invented itself."""
    made = r"^NEW(\d{1,18})-"
    number = lambda c: F.max(F.when(F.col(c).rlike(made), F.regexp_extract(c, made, 1).cast("long")))
    used = raw.agg(F.greatest(number("transaction_id"), number("customer_id"))).first()[0]
    return f"NEW{1 if used is None else used + 1}-"


def invent_payments(processed: DataFrame, raw: DataFrame, seed: int = 42, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """As many invented payments as ``processed`` has rows, with the ten business columns.

    No transaction or customer id occurs in ``raw``, and no row has time, merchant and amount of a raw row.
    Missing customers and times stay as frequent as they are. The same input and seed give the same rows.
    """
    prefix = _unused_prefix(raw)
    real = materialize(processed.select(*BUSINESS_COLUMNS))
    # The salt comes from the whole table: new customer ids can't be found by trying out known ids.
    rows, salt = real.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(F.lit(seed), *BUSINESS_COLUMNS))).first()
    salt = F.lit(salt or 0)
    block = bounded(seed, "block", max(1, rows // ROWS_PER_BLOCK), salt, *BUSINESS_COLUMNS)
    dealt = real.select("*", block.alias("_block"), F.xxhash64(salt, F.lit("order"), *BUSINESS_COLUMNS).alias("_draw"))

    order = ["currency", "country", "_draw", *BUSINESS_COLUMNS]
    group = Window.partitionBy("_block", "currency", "country")
    ring = group.orderBy("_draw", *BUSINESS_COLUMNS)
    everyone = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def ahead(column: str, steps: int):
        """The value ``steps`` payments further in the group's ring."""
        first = F.nth_value(F.struct(column), steps).over(everyone)
        return F.coalesce(F.lead(F.struct(column), steps).over(ring), first, F.struct(column))[column]

    swapped = dealt.repartition("_block").select(
        *[c for c in BUSINESS_COLUMNS if c not in ("transaction_id", "customer_id", "amount")],
        "_block",
        F.row_number().over(Window.partitionBy("_block").orderBy(*order)).alias("_place"),
        ahead("customer_id", 1).alias("_customer"),
        ahead("amount", 2).alias("_amount"),
        F.to_date(ahead("timestamp", 3)).alias("_day"),
    )
    customer = F.concat(F.lit(f"{prefix}CUST"), F.lpad(F.lower(F.hex(F.xxhash64(salt, F.lit("customer"), "_customer"))), 16, "0"))
    made = swapped.select(
        F.concat(F.lit(f"{prefix}TXN"), "_block", F.lit("-"), F.lpad(F.col("_place").cast("string"), 6, "0")).alias("transaction_id"),
        F.when(F.col("_customer").isNotNull(), customer).alias("customer_id"),
        F.greatest(F.round("_amount", 2), F.lit(0.01)).alias("amount"),
        *[c for c in BUSINESS_COLUMNS if c not in ("transaction_id", "customer_id", "amount")],
        "_day",
        F.lit(0).alias("_tries"),
    )
    return _at_new_times(materialize(made), raw, seed, rules).select(*BUSINESS_COLUMNS)


def _at_new_times(made: DataFrame, raw: DataFrame, seed: int, rules: Rules) -> DataFrame:
    """Rows at a drawn second of their hour and weekday, in the week of ``_day``; drawn again while it is that of a real payment."""
    taken = raw.select("timestamp", F.coalesce("merchant", F.lit(rules.merchant_placeholder)).alias("merchant"), "amount")
    taken = taken.where(F.col("timestamp").isNotNull() & (F.col("amount") > 0))
    own = F.to_date("timestamp")
    monday = F.date_sub(F.coalesce("_day", own), F.weekday(F.coalesce("_day", own)))
    second = F.hour("timestamp") * 3600 + bounded(seed, "second", 3600, F.col("transaction_id"), F.col("_tries"))
    moved = F.timestamp_add("SECOND", second, F.date_add(monday, F.weekday(own)).cast("timestamp_ntz"))
    keys = ["timestamp", "merchant", "amount"]
    done, few = [], False
    while True:
        timed = made.withColumn("_hour", F.col("timestamp")).withColumn("timestamp", moved)
        # A few rows go to the real payments; many meet them in a shuffle.
        clashes = taken.join(F.broadcast(timed), keys).select(*timed.columns).distinct() if few else timed.join(taken, keys, "left_semi")
        clashes = materialize(clashes)
        again = clashes.count()
        if not again:
            return reduce(DataFrame.unionByName, [*done, timed])
        few = again <= BROADCAST_ROWS
        ids = clashes.select("transaction_id")
        done.append(timed.join(F.broadcast(ids) if few else ids, "transaction_id", "left_anti"))
        made = clashes.withColumn("timestamp", F.col("_hour")).withColumn("_tries", F.col("_tries") + 1).select(*made.columns)
