"""Misspelt merchant names, mapped to the merchant that was meant."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylake.operators.summaries import COUNT, merchant_summary_normalised
from paylake.rules import DEFAULT_RULES, Rules
from paylake.sources.storage import materialize


def one_edit(a: str, b: str) -> bool:
    """Whether inserting, removing or replacing one character, or swapping two neighbours, turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[i:], b[i:]
    return a[1:] == b or a == b[1:] or a[1:] == b[1:] or (a[:2] == b[1::-1] and a[2:] == b[2:])


def meant_names(names: DataFrame, times: int = 100, apart: tuple[str, ...] = ()) -> DataFrame:
    """``name, transactions, merchant`` from distinct ``name, transactions``: the merchant that each name stands for.

    A name is a misspelling of one that is a single edit away and has at least ``times`` its
    transactions; of several the most common counts. Names in ``apart`` have nothing to do with others.
    Two names that are one edit apart share a spelling once a character is left out of one or both, so only names
    with such a spelling in common are compared. Every step towards the name meant multiplies the transactions, so few are needed.
    """
    names = materialize(names.select("name", F.col(COUNT).alias("n")))
    places = F.sequence(F.lit(0), F.char_length("name"))
    without = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring("name", F.lit(1), i), F.substring("name", i + 2, F.char_length("name")))))
    spelt = names.where(~F.col("name").isin(*apart) if apart else F.lit(True)).select("name", "n", F.explode(F.array_distinct(without)).alias("spelling"))

    @F.pandas_udf("boolean")
    def edited(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([one_edit(x, y) for x, y in zip(a, b)], dtype=bool)

    other = spelt.select("spelling", F.col("name").alias("other"), F.col("n").alias("others"))
    pairs = spelt.join(other, "spelling").where(F.col("others") >= times * F.col("n")).select("name", "other", "others").distinct()
    best = Window.partitionBy("name").orderBy(F.desc("others"), F.asc("other"))
    steps = pairs.where(edited("name", "other")).withColumn("place", F.row_number().over(best)).where("place = 1")
    steps = materialize(steps.select(F.col("name").alias("merchant"), F.col("other").alias("next")))
    found, moved = names.withColumn("merchant", F.col("name")), True
    while moved:
        found = materialize(found.join(steps, "merchant", "left"))
        moved = found.where("next is not null").limit(1).count() > 0
        found = found.withColumn("merchant", F.coalesce("next", "merchant")).drop("next")
    return found.select("name", F.col("n").alias(COUNT), "merchant")


def misspelt_merchants(processed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The merchant that each folded merchant name of processed payments stands for; the placeholder stays apart."""
    names = merchant_summary_normalised(processed).select(F.col("merchant").alias("name"), COUNT)
    return meant_names(names, apart=(rules.merchant_placeholder.lower(),))
