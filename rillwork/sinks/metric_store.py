"""A store of metric points for time-range queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillwork.functions.sql import literal
from rillwork.functions.tags import from_tag_set, to_tag_set
from rillwork.functions.times import from_epoch_nanos, timestamp_literal, utc_date
from rillwork.operators.rows import derive
from rillwork.operators.series import TimeRange
from rillwork.sinks.upsert_table import UpsertTable
from rillwork.sources.metric_points import lines_to_points

_KEY_COLUMNS = ["measurement", "tag_set", "field", "time_ns"]
_PARTITION_COLUMNS = ["measurement_dir", "point_day"]
_VALUE_COLUMNS = ["value_long", "value_double", "value_string"]

_SAFE_NAME_PATTERN = literal(r"\A[A-Za-z0-9][\w.-]{0,99}\z")


def _partition_dir_name(measurement: str) -> str:
    """Return SQL for the measurement name, or its MD5 hash if it is unsafe as a directory name."""
    return f"IF({measurement} RLIKE {_SAFE_NAME_PATTERN}, {measurement}, md5({measurement}))"


class MetricStore:
    """Metric points partitioned by measurement and day.

    For each series, field and timestamp, the point with the highest `seq` is kept.
    """

    def __init__(self, spark: SparkSession, path: str):
        # The partition columns are derived from the key. Including them in it lets partition
        # filters be pushed down through the merge.
        self._table = UpsertTable(
            spark,
            path,
            _KEY_COLUMNS + _PARTITION_COLUMNS,
            "seq",
            _PARTITION_COLUMNS,
            lookup_by=_KEY_COLUMNS[:2],
            rebalance=True,
        )

    def upsert(self, samples: DataFrame, batch_id: int) -> None:
        """Upsert rows with seq, measurement, tags, time_ns and an array of typed `fields`."""
        keyed = samples.selectExpr(
            "seq",
            "measurement",
            f"{to_tag_set('tags')} AS tag_set",
            "time_ns",
            f"{_partition_dir_name('measurement')} AS measurement_dir",
            f"{utc_date(from_epoch_nanos('time_ns'))} AS point_day",
            "fields",
        )
        self._table.merge(lines_to_points(keyed), batch_id)

    def points(self) -> DataFrame:
        """Return all stored points, each with exactly one of its three value columns set."""
        return self._table.read().select(*_KEY_COLUMNS, "point_day", *_VALUE_COLUMNS)

    def readings(
        self, measurement: str, time_range: TimeRange | None = None
    ) -> DataFrame:
        """Return a measurement's numeric points in the schema used by panels and alerts."""
        numeric_points = self._table.read().where(
            f"""measurement_dir = {_partition_dir_name(literal(measurement))}
            AND measurement = {literal(measurement)} AND value_string IS NULL"""
        )
        timestamped = derive(numeric_points, point_ts=from_epoch_nanos("time_ns"))
        if time_range is not None:
            first_day, last_day = (
                utc_date(timestamp_literal(ts))
                for ts in (time_range.first, time_range.last)
            )
            timestamped = timestamped.where(
                f"point_day >= {first_day} AND point_day <= {last_day} AND {time_range.holds()}"
            )
        return derive(timestamped, _tags=from_tag_set("tag_set")).selectExpr(
            "seq",
            "measurement",
            "get(filter(_tags, _tag -> _tag.tag_name = 'host'), 0).tag_value AS host",
            "filter(_tags, _tag -> _tag.tag_name <> 'host') AS tags",
            "field",
            "point_ts",
            "coalesce(value_double, double(value_long)) AS reading",
        )
