"""DuckDB reference queries for the jobs in ``evaluation``."""

from roomtide.plans.shared_sql import CLEAN_READINGS_CTE, MESSAGES_CTE, to_utc

_VALID_SCORES_CTE = (
    "scores AS (FROM score_log WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1)"
)


def _roc_curve_cte(keys: str) -> str:
    return f"""curve AS (
    SELECT DISTINCT {keys}, probability AS threshold,
           (sum(label) OVER above)::BIGINT AS tp, (sum(1 - label) OVER above)::BIGINT AS fp,
           (sum(label) OVER whole)::BIGINT AS positives, sum(1 - label) OVER whole AS negatives
    FROM scores
    WINDOW whole AS (PARTITION BY {keys}),
           above AS (PARTITION BY {keys} ORDER BY probability DESC))"""


AREA_UNDER_ROC = f"""
WITH {_VALID_SCORES_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_version ORDER BY probability)
              + (count(*) OVER (PARTITION BY model_version, probability) - 1) / 2 AS mid_rank
    FROM scores)
SELECT model_version, count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0) AS negatives,
       (sum(mid_rank * label) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY model_version"""

ROC_CURVE = f"""
WITH {_VALID_SCORES_CTE}, {_roc_curve_cte("model_version")}
SELECT model_version, threshold, tp AS true_positives, fp AS false_positives,
       tp / nullif(positives, 0) AS true_positive_rate,
       fp / nullif(negatives, 0) AS false_positive_rate, tp / (tp + fp) AS precision_value
FROM curve"""

BEST_THRESHOLD = f"""
WITH {_VALID_SCORES_CTE}, {_roc_curve_cte("model_version, room")}
SELECT model_version, room, threshold, tp, fp, positives - tp AS fn,
       2 * tp / (tp + fp + positives) AS f1
FROM curve WHERE positives > 0
QUALIFY row_number() OVER (PARTITION BY model_version, room ORDER BY f1 DESC, threshold DESC) = 1"""

CONFUSION_BY_ROOM = f"""
WITH {_VALID_SCORES_CTE}
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / nullif(tp + fp, 0) AS precision_value,
       tp / nullif(tp + fn, 0) AS recall_value, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (
    SELECT model_version, room,
           count(*) FILTER (probability > 0.5 AND label = 1) AS tp,
           count(*) FILTER (probability > 0.5 AND label = 0) AS fp,
           count(*) FILTER (probability <= 0.5 AND label = 1) AS fn,
           count(*) FILTER (probability <= 0.5 AND label = 0) AS tn
    FROM scores GROUP BY GROUPING SETS ((model_version, room), (model_version)))"""

PROBABILITY_CALIBRATION = f"""
WITH {_VALID_SCORES_CTE}
SELECT model_version,
       (SELECT count(*) FROM range(1, 10) AS edges(k) WHERE k / 10 <= probability)::INTEGER AS band,
       count(*) AS row_count, avg(probability) AS mean_probability, avg(label) AS occupied_share,
       avg(pow(probability - label, 2)) AS brier_score
FROM scores GROUP BY 1, 2"""

COMPARE_MODEL_VERSIONS = f"""
WITH {_VALID_SCORES_CTE},
moments AS (
    SELECT model_version, room, time, max(probability) AS p, p > 0.5 AS active,
           active::INTEGER = max(label) AS correct
    FROM scores GROUP BY model_version, room, time)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS shared,
       count(*) FILTER (a.active <> b.active) AS disagreements,
       count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
       count(*) FILTER (b.correct AND NOT a.correct) AS only_b_right,
       avg(abs(a.p - b.p)) AS mean_gap
FROM moments a JOIN moments b USING (room, time)
WHERE a.model_version < b.model_version GROUP BY 1, 2"""

FEATURE_DRIFT = f"""
WITH {MESSAGES_CTE},
trained AS (
    FROM (SELECT co2_value, temp_value, light_value, humidity_value FROM room_snapshots)
    UNPIVOT (x FOR feature IN (co2_value, temp_value, light_value, humidity_value))
    WHERE isfinite(x)),
live AS (
    FROM (SELECT date_trunc('month', {to_utc("msg_time")})::DATE AS month_start,
                 co2_value, temp_value, light_value, humidity_value FROM messages)
    UNPIVOT (x FOR feature IN (co2_value, temp_value, light_value, humidity_value))
    WHERE isfinite(x)),
sorted AS (SELECT feature, list(x ORDER BY x) AS xs FROM trained GROUP BY feature),
bins AS (
    SELECT feature, k,
           CASE WHEN k = 0 THEN '-inf'::DOUBLE ELSE xs[(k * len(xs) + 9) // 10] END AS low,
           CASE WHEN k = 9 THEN 'inf'::DOUBLE ELSE xs[((k + 1) * len(xs) + 9) // 10] END AS high
    FROM sorted, range(10) AS numbers(k)),
trained_shares AS (
    SELECT feature, k, (count(*) FILTER (x > low AND x <= high) + 1) / (count(*) + 10) AS share
    FROM trained JOIN bins USING (feature) GROUP BY 1, 2),
live_shares AS (
    SELECT feature, k, month_start, count(*) AS live_values,
           (count(*) FILTER (x > low AND x <= high) + 1) / (count(*) + 10) AS share
    FROM live JOIN bins USING (feature) GROUP BY 1, 2, 3)
SELECT feature, month_start, live_values, sum((l.share - t.share) * ln(l.share / t.share)) AS psi
FROM live_shares l JOIN trained_shares t USING (feature, k) GROUP BY 1, 2, 3"""

MESSAGE_LATENESS = f"""
WITH {MESSAGES_CTE},
lagged AS (
    SELECT *, (max(epoch_us(time)) OVER earlier - epoch_us(time)) / 1e6 AS behind
    FROM messages
    WINDOW earlier AS (
        PARTITION BY msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT msg_partition,
       CASE WHEN time IS NULL THEN 'no_time' WHEN behind IS NULL OR behind <= 0 THEN 'in_order'
            WHEN behind <= 60 THEN 'minute' WHEN behind <= 3600 THEN 'hour'
            ELSE 'later' END AS band,
       count(*) AS messages, max((epoch_us(msg_time) - epoch_us(time)) / 1e6) AS max_delay_seconds
FROM lagged GROUP BY 1, 2"""

GATEWAY_BIAS = f"""
WITH {CLEAN_READINGS_CTE}, {MESSAGES_CTE},
live AS (
    SELECT room, time, unnest(['co2', 'temperature', 'light', 'humidity']) AS sensor,
           unnest([co2_value, temp_value, light_value, humidity_value]) AS value
    FROM messages WHERE time IS NOT NULL AND room <> ''),
gaps AS (
    SELECT l.room, l.sensor, date_trunc('month', {to_utc("l.time")})::DATE AS month_start,
           CASE WHEN epoch_us(l.time) - epoch_us(c.time) <= 10e6 THEN l.value - c.value END AS gap
    FROM (FROM live WHERE isfinite(value)) l
    ASOF LEFT JOIN clean c ON l.room = c.room AND l.sensor = c.sensor AND l.time >= c.time)
SELECT room, sensor, month_start, count(*) AS live_values, count(gap) AS paired,
       quantile_disc(gap, 0.5) AS bias, quantile_disc(abs(gap), 0.5) AS typical_error
FROM gaps GROUP BY room, sensor, month_start"""
