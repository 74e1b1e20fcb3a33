"""Sets of merchants that the same customers use.

Sets are found one size after the other. For every frequent set there are rows with the merchants that follow it in
the baskets that hold it, equal ones kept once with their number. Counting those merchants gives the frequent
sets with one merchant more; a merchant that is not frequent after a set is left out of all longer ones.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.operators.ranking import number_rows
from paylake.rules import DEFAULT_RULES, Rules
from paylake.sources.storage import materialize

#: Frequent sets that are sent to every task; more of them are joined by a shuffle.
BROADCAST_SETS = 1_000_000


def frequent_sets(baskets: DataFrame, needed: int) -> DataFrame:
    """``items, customers`` of every set that at least ``needed`` baskets hold in full.

    ``baskets`` has an array ``items`` of different numbers in ascending order, as the sets found have.
    """
    none = F.array().cast("array<int>")
    rows = materialize(baskets.groupBy(F.col("items").alias("rest")).agg(F.count(F.lit(1)).alias("n")).select(none.alias("items"), "rest", "n"))
    found = baskets.sparkSession.createDataFrame([], "items array<int>, customers long")
    while True:
        longer = rows.select("items", "n", F.explode("rest").alias("item")).groupBy("items", "item").agg(F.sum("n").alias("customers"))
        longer = materialize(longer.where(F.col("customers") >= needed))
        sets = longer.count()
        if not sets:
            return found
        found = found.unionByName(longer.select(F.concat("items", F.array("item")).alias("items"), "customers"))
        following = longer.groupBy("items").agg(F.collect_list("item").alias("following"))
        rows = rows.join(F.broadcast(following) if sets <= BROADCAST_SETS else following, "items")
        rows = rows.select("items", "n", F.array_intersect("rest", "following").alias("rest")).where(F.size("rest") > 1)
        rows = rows.select("items", "n", "rest", F.posexplode("rest").alias("at", "item")).where(F.col("at") + 1 < F.size("rest"))
        rest = F.slice("rest", F.col("at") + 2, F.size("rest"))
        rows = materialize(rows.groupBy(F.concat("items", F.array("item")).alias("items"), rest.alias("rest")).agg(F.sum("n").alias("n")))


def merchants_together(processed: DataFrame, support: float = 0.02, at_least: int = 10, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``merchants, customers, support, lift`` of every set of two or more merchants that enough customers paid.

    Enough is a share ``support`` of all customers, and ``at_least`` of them; counts are exact. ``lift`` above 1 says that
    the merchants go together more often than by chance. Payments without a customer or a merchant don't count.
    """
    known = processed.where(F.col("customer_id").isNotNull() & (F.col("merchant") != rules.merchant_placeholder))
    baskets = known.groupBy("customer_id").agg(F.collect_set("merchant").alias("merchants"))
    baskets = materialize(baskets.select(F.monotonically_increasing_id().alias("basket"), "merchants"))
    every = baskets.count()
    needed = max(at_least, math.ceil(round(support * every, 6)))
    paid = baskets.select("basket", F.explode("merchants").alias("merchant"))
    common = paid.groupBy("merchant").agg(F.count(F.lit(1)).alias("single")).where(F.col("single") >= needed)
    # Numbers in the order of the names take less room than the names.
    common = materialize(number_rows(common, [F.col("merchant")], "item").withColumn("item", F.col("item").cast("int")))
    coded = paid.join(F.broadcast(common), "merchant").groupBy("basket").agg(F.array_sort(F.collect_list("item")).alias("items"))
    sets = frequent_sets(coded, needed).where(F.size("items") > 1)
    named = sets.select("items", "customers", F.explode("items").alias("item")).join(F.broadcast(common), "item")
    named = named.groupBy("items", "customers").agg(
        F.array_sort(F.collect_list("merchant")).alias("merchants"), F.product(F.col("single") / every).alias("chance")
    )
    share = F.col("customers") / every
    return named.select("merchants", "customers", share.alias("support"), (share / F.col("chance")).alias("lift"))
