"""Expected results of the user-logic jobs with their default logic, as DuckDB SQL queries."""

from rillwork.plans.shared_sql import NUMBERS, documents

USER_VALUE_MAPPER = f"""
    SELECT seq, topic, record_key,
        CASE WHEN doc IS NOT NULL
            THEN json_merge_patch(doc, '{{"phone":null,"streetAddress":null}}')::VARCHAR END
            AS mapped_value,
        record_value IS NOT NULL AND doc IS NULL AS failed
    FROM {documents("entity_records")}"""

USER_ORDERED_REDUCER = f"""
    SELECT record_key, count(*) AS value_count,
        list_reduce(list(number::BIGINT ORDER BY seq),
            lambda result, value: ((31 * result + value) % 1000000007 + 1000000007) % 1000000007)
            AS reduced
    FROM {NUMBERS} WHERE record_key IS NOT NULL GROUP BY record_key"""

USER_TIMER_PROCESSOR = """
    WITH marked AS (
        SELECT record_key AS host, record_ts,
            record_ts > lag(record_ts) OVER (PARTITION BY record_key ORDER BY record_ts)
                + INTERVAL 60 SECOND AS after_silence
        FROM metric_lines WHERE record_key IS NOT NULL)
    SELECT host, max(record_ts) + INTERVAL 60 SECOND AS fired_ts, min(record_ts) AS first_ts,
        max(record_ts) AS last_ts, count(*) AS record_count
    FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY host ORDER BY record_ts)
        AS spell FROM marked)
    GROUP BY host, spell"""
