"""Document projections that prevent name collisions between operator and input columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from rillwork.functions.sql import quoted

# Composite key that distinguishes rows even when an id is null or shared by different texts.
TEXT_KEY = ("doc_id", "text_hash")

_ID_AND_TEXT_EXPRS = ("bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions. Null text becomes an empty string."""
    return docs.selectExpr(*_ID_AND_TEXT_EXPRS)


def nest_row_with_text(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all columns in a `row` struct so new columns cannot collide with them."""
    return docs.select("text", struct("*").alias("row"))


def restored(nested_df: DataFrame, docs: DataFrame, /, **new_columns: str) -> DataFrame:
    """Unnest the columns of `docs` from `row` and append `new_columns`, replacing any of the same name."""
    original_columns = [
        f"row.{quoted(name)}" for name in docs.drop(*new_columns).columns
    ]
    return nested_df.selectExpr(
        *original_columns, *[f"{expr} AS {name}" for name, expr in new_columns.items()]
    )


def nest_row_with_text_key(docs: DataFrame) -> DataFrame:
    """Like `nest_row_with_text`, but also add the `TEXT_KEY` columns for joining results back."""
    return docs.selectExpr(*_ID_AND_TEXT_EXPRS, "struct(*) AS row").selectExpr(
        "*", "xxhash64(text) AS text_hash"
    )
