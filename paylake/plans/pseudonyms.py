"""Payments, disputes and reversals for readers outside the company, without real customer and transaction ids."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 64
ID_COLUMNS = ("transaction_id", "customer_id")


def pseudonym(value: Column, kind: str, secret: bytes) -> Column:
    """HMAC-SHA256 of ``kind`` and ``value`` under ``secret``, in hexadecimal digits; NULL stays NULL.

    Nobody without the secret can find a value by trying out all of them. Spark prints the secret's pads
    where it prints query plans, so keep plans and event logs of such jobs as safe as the secret.
    """
    if len(secret) < 16:
        raise ValueError("the secret needs at least 16 bytes")
    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK_BYTES else secret).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(inner, F.encode(F.lit(f"{kind}:"), "UTF-8"), value.cast("binary"))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(message, 256))), 256)


def pseudonymise(df: DataFrame, secret: bytes) -> DataFrame:
    """``df`` with pseudonyms in its customer and transaction ids; equal ids get equal ones in every table."""
    return df.withColumns({c: pseudonym(F.col(c), c, secret) for c in ID_COLUMNS if c in df.columns})


def publish_pseudonymised(tables: dict[str, DataFrame], root: str, secret: bytes) -> dict[str, str]:
    """Writes each table with pseudonyms to a folder of its name under ``root``; returns the folders."""
    paths = {name: f"{root.rstrip('/')}/{name}" for name in tables}
    for name, df in tables.items():
        pseudonymise(df, secret).write.mode("overwrite").parquet(paths[name])
    return paths
