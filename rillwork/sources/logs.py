"""Parse JSON container logs into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rillwork.functions.json_text import MEMBER, as_struct, as_text, document_as_member
from rillwork.functions.sql import let, literal, struct
from rillwork.operators.rows import expand_struct

# The log collector's own logs are excluded to avoid a feedback loop.
COLLECTOR_IMAGE = "logstash"

_PAYLOAD_SCHEMA = {
    "@timestamp": MEMBER,
    "message": MEMBER,
    "docker": {"name": MEMBER, "image": MEMBER},
}
_ISO_TIME = literal(
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def parse_logs(
    raw_logs: DataFrame, collector_image: str = COLLECTOR_IMAGE
) -> DataFrame:
    """Parse logs into log_ts, sender, container_name, image, message and parse_failed.

    A missing or invalid timestamp falls back to `received_ts`. A malformed payload is kept
    verbatim as the message. Null payloads and the collector's own logs are dropped.
    """
    column_exprs = {
        "_time": as_text("_log.`@timestamp`"),
        "container_name": as_text("_log.docker.name"),
        "image": as_text("_log.docker.image"),
        "message": f"IF(_log IS NULL, payload, {as_text('_log.message')})",
        "parse_failed": "_log IS NULL",
    }
    log_struct = let(
        "_log",
        as_struct(document_as_member("payload"), _PAYLOAD_SCHEMA),
        struct(column_exprs),
    )
    parsed_df = expand_struct(raw_logs.where("payload IS NOT NULL"), log_struct)
    event_ts = f"IF(_time RLIKE {_ISO_TIME}, try_cast(_time AS timestamp), NULL)"
    return parsed_df.where(
        f"startswith(image, {literal(collector_image)}) IS NOT TRUE"
    ).selectExpr(
        f"coalesce({event_ts}, received_ts) AS log_ts",
        "sender",
        "container_name",
        "image",
        "message",
        "parse_failed",
    )
