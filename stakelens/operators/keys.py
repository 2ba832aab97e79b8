"""Key columns between raw bytes and base58 text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.base58 import from_base58, to_base58


def keys_to_text(df: DataFrame, *cols: str) -> DataFrame:
    """Replaces binary key columns by their base58 text."""
    return df.withColumns({c: to_base58(F.col(c)) for c in cols})


def keys_to_bytes(df: DataFrame, *cols: str) -> DataFrame:
    """Replaces base58 text columns by 32-byte keys (null when invalid)."""
    return df.withColumns({c: from_base58(F.col(c)) for c in cols})


def convert_key_columns(df: DataFrame, cols: list[str], to: str) -> DataFrame:
    """Converts the named columns to ``'text'`` (base58) or ``'bytes'``."""
    if to == "text":
        return keys_to_text(df, *cols)
    if to == "bytes":
        return keys_to_bytes(df, *cols)
    raise ValueError("to must be 'text' or 'bytes'")


def creators_to_text(df: DataFrame, col: str = "creators") -> DataFrame:
    """Turns the binary addresses of an array of creator structs into base58.

    The keys are encoded in one batch column first, because a Python UDF
    cannot run inside a higher-order function.
    """
    from stakelens.functions.base58 import array_to_base58

    df = df.withColumn("_creator_keys", array_to_base58(F.transform(col, lambda c: c["address"])))
    text = F.transform(
        col,
        lambda c, i: F.struct(
            F.element_at(F.col("_creator_keys"), i + 1).alias("address"),
            c["verified"].alias("verified"),
            c["share"].alias("share"),
        ),
    )
    return df.withColumn(col, text).drop("_creator_keys")
