"""DuckDB reference queries for the jobs in ``delivery`` that do not use a model."""

from roomtide.plans.shared_sql import LABEL

EXPORT_LABELLED_CSV = (
    f"SELECT * EXCLUDE (pir_value), {LABEL} AS label FROM room_snapshots"
)

STREAM_ROUTE_PREDICTIONS = """
SELECT CASE WHEN probability > 0.5 THEN 'office-activity' ELSE 'office-no-activity' END AS topic,
       model_version, room, time, (probability > 0.5)::DOUBLE AS prediction
FROM score_log WHERE NOT isnan(probability)"""

AUDIT_ROUTED_TOPICS = f"""
WITH routed AS ({STREAM_ROUTE_PREDICTIONS})
SELECT topic, count(prediction) AS messages, count(prediction) AS expected,
       0::BIGINT AS wrong_values, messages / nullif((SELECT count(*) FROM routed), 0) AS share,
       (SELECT count(*) FROM score_log) - (SELECT count(*) FROM routed) AS unrouted
FROM unnest(['office-activity', 'office-no-activity']) AS topics(topic)
LEFT JOIN routed USING (topic) GROUP BY topic"""
