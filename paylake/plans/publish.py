"""The analytics stage: the six published summaries of the processed table.

Each summary is a narrow columnar scan of the processed table (two to four of
its sixteen columns) and one partial-then-final aggregation; the results are
bounded by the number of groups and are written in sorted ranges.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.operators import summaries
from paylake.operators.cleaning import PROCESSED_SQL
from paylake.rules import DEFAULT_RULES, Rules
from paylake.sources.parquet import write_ordered

SUMMARY_NAMES = (
    "merchant_summary",
    "time_summary",
    "category_summary",
    "country_summary",
    "payment_summary",
    "customer_summary",
)


def summary_specs(rules: Rules = DEFAULT_RULES) -> dict:
    """Name -> (builder, row order) of each published summary."""
    return {
        "merchant_summary": (summaries.merchant_summary, summaries.measure_order(summaries.REVENUE, "merchant")),
        "time_summary": (summaries.time_summary, summaries.time_order()),
        "category_summary": (summaries.category_summary, summaries.measure_order(summaries.REVENUE, "category")),
        "country_summary": (summaries.country_summary, summaries.measure_order(summaries.REVENUE, "country")),
        "payment_summary": (
            summaries.payment_summary,
            summaries.measure_order(summaries.COUNT, "payment_method"),
        ),
        "customer_summary": (
            lambda df: summaries.customer_summary(df, rules),
            summaries.measure_order("total_spent_eur", "customer_id"),
        ),
    }


def publish(processed: DataFrame, root: str, rules: Rules = DEFAULT_RULES, names=SUMMARY_NAMES) -> dict:
    """Write each summary to ``<root>/<name>``, replacing earlier output; returns name -> path.

    The summaries are independent Spark jobs over the same table, submitted
    together from a few driver threads so the scheduler can overlap them.
    """
    specs = summary_specs(rules)

    def write(name):
        build, order = specs[name]
        return name, write_ordered(build(processed), f"{root.rstrip('/')}/{name}", order)

    names = list(names)
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        return dict(pool.map(write, names))


def written_rows(spark: SparkSession, paths: dict, label: str = "summary") -> DataFrame:
    """(name, rows) for each written table, counted on the tables as read back."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
        for name, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _group_count_sql(name: str, keys: str, cap: str = "") -> str:
    count = "count(*)" if not cap else f"least(count(*), {cap})"
    return f"SELECT '{name}' AS summary, CAST({count} AS BIGINT) AS rows FROM (SELECT {keys} FROM processed GROUP BY ALL) g"


# Reference SQL (DuckDB dialect) over a view ``payment_raw``: rows of each written summary.
PUBLISHED_ROWS_SQL = f"""
WITH processed AS ({PROCESSED_SQL})
{_group_count_sql("merchant_summary", "merchant")}
UNION ALL {_group_count_sql("time_summary", "day_of_week, is_weekend, hour")}
UNION ALL {_group_count_sql("category_summary", "category")}
UNION ALL {_group_count_sql("country_summary", "country")}
UNION ALL {_group_count_sql("payment_summary", "payment_method")}
UNION ALL {_group_count_sql("customer_summary", "customer_id", "1000")}
"""
