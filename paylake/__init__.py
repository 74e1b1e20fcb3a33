"""paylake: batch and streaming analytics of card and bank payments on Spark.

The package reads raw payment records, audits their quality, cleans and enriches
them (euro conversion, calendar parts, flags) and publishes summary tables. Every
operator is a function of DataFrames and Columns built from Spark's own
expressions, so Catalyst can push filters into scans, prune columns and plan
partial aggregations.
"""

from paylake.rules import Rules, DEFAULT_RULES
from paylake.schema import BUSINESS_COLUMNS, PROCESSED_COLUMNS, RAW_SCHEMA

__all__ = ["Rules", "DEFAULT_RULES", "BUSINESS_COLUMNS", "PROCESSED_COLUMNS", "RAW_SCHEMA"]
