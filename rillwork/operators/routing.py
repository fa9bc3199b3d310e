"""Conditional record routing, fan-out and observed metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rillwork.functions.sql import literal, quoted
from rillwork.operators.rows import derive


def first_matching_branch(branches: Mapping[str, str]) -> str:
    """Build a CASE expression for the name of the first matching branch, or null if none match."""
    cases = " ".join(
        f"WHEN {condition} THEN {literal(name)}" for name, condition in branches.items()
    )
    return f"CASE {cases} END"


def route_records(records: DataFrame, branches: Mapping[str, str]) -> DataFrame:
    """Set each record's `topic` to its first matching branch, and drop unmatched records."""
    return derive(records, topic=first_matching_branch(branches)).where(
        "topic IS NOT NULL"
    )


def split_streams(df: DataFrame, streams: Mapping[str, str]) -> DataFrame:
    """Fan out each row to every stream whose condition it matches, adding `stream_name`."""
    name_exprs = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)" for name, condition in streams.items()
    )
    return derive(df, stream_name=f"explode(array({name_exprs}))").where(
        "stream_name IS NOT NULL"
    )


def observe_metrics(
    df: DataFrame, observation: str | Observation, **metrics: str
) -> DataFrame:
    """Observe the row count and any additional aggregate metrics, leaving the rows unchanged.

    For a batch query, pass an `Observation`. For a streaming query, pass a name; the metrics are
    reported under it in each micro-batch's progress, available to a `StreamingQueryListener`.
    """
    all_metrics = {"record_count": "count(*)", **metrics}
    return df.observe(
        observation,
        *[F.expr(f"{expr} AS {quoted(name)}") for name, expr in all_metrics.items()],
    )
