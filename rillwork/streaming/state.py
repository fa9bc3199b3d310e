"""Per-key running aggregates that carry over between micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rillwork.functions.sql import literal
from rillwork.operators.ordered import (
    RunningAggregate,
    with_aggregate_inputs,
    with_running_aggregates,
    with_position,
)
from rillwork.operators.rows import aggregate, derive, union_all
from rillwork.streaming.run import Run

_PROGRESS_KEY = "reached"


class RunningState:
    """Streaming version of `with_running_aggregates`, backed by a state table with one row per key.

    Spark's built-in per-key state would send all of a hot key's records through one task. Here
    they are split across tasks as in a batch job. Rows may arrive in any order within a batch,
    but an out-of-order batch raises an error rather than producing incorrect values.
    """

    def __init__(
        self,
        run: Run,
        name: str,
        keys: Sequence[str],
        order: str,
        **aggregates: RunningAggregate,
    ):
        self._table = run.table(name, keys)
        self._keys = list(keys)
        self._order = order
        self._folds = aggregates

    def load(self, start: DataFrame) -> None:
        """Initialize the state from `start`: one row per key, with a column for each aggregate."""
        self._table.load(derive(start, **{_PROGRESS_KEY: "bigint(NULL)"}))

    def advance(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Update the state and return `batch_df`, which should be cached, with its running aggregates."""
        previous_state = self._table.read_before(batch_id, keys_of=batch_df)
        state_to_merge = (
            previous_state if self._needs_earlier(batch_df, batch_id) else None
        )
        self._table.merge(self._state_after(batch_df, state_to_merge), batch_id)
        start = None if previous_state is None else previous_state.drop(_PROGRESS_KEY)
        return with_running_aggregates(
            batch_df, self._keys, [self._order], start, **self._folds
        )

    def after(self, batch_id: int) -> DataFrame:
        """Return each key's aggregates over all rows up to and including this batch."""
        return self._table.read_before(batch_id + 1).drop(_PROGRESS_KEY)

    def _needs_earlier(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Return whether the update needs the previous state, for its values or to validate ordering.

        A `last` aggregate over a non-nullable input always takes its value from the current batch.
        """
        input_schema = with_aggregate_inputs(batch_df, self._folds).schema
        if any(
            agg.function != "last" or input_schema[name].nullable
            for name, agg in self._folds.items()
        ):
            return True
        if batch_id <= 0:
            return False
        min_order = batch_df.selectExpr(f"min({self._order})").first()[0]
        versions_df = self._table.versions_before(batch_id)
        # When batches arrive in order, file statistics let this filter skip every row.
        return (
            versions_df is not None
            and not versions_df.where(versions_df[_PROGRESS_KEY] >= min_order).isEmpty()
        )

    def _state_after(
        self, batch_df: DataFrame, previous_state: DataFrame | None
    ) -> DataFrame:
        batch_inputs = with_aggregate_inputs(
            with_position(batch_df, [self._order]), self._folds
        )
        all_inputs = union_all(
            derive(batch_inputs, **{_PROGRESS_KEY: "bigint(NULL)"}), previous_state
        )
        error_message = literal(f"batches must arrive in the order of {self._order}")
        progress_expr = f"""IF(min({self._order}) <= max({_PROGRESS_KEY}),
            raise_error({error_message}), max({self._order}))"""
        agg_exprs = {name: agg.summary(name) for name, agg in self._folds.items()}
        return aggregate(
            all_inputs, self._keys, **agg_exprs, **{_PROGRESS_KEY: progress_expr}
        )
