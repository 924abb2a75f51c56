"""Reference SQL (DuckDB dialect) for the request-scoring jobs (as of 2025-03-31 00:00)."""

from headway.plans.panel_sql import CADENCE_SQL, CLEAN_OBSERVATIONS_SQL, RAW_TS
from headway.plans.run_sql import RESIDUAL_QUANTILES_SQL

AS_OF = "TIMESTAMP '2025-03-31 00:00:00'"

VALIDATE_REQUESTS_SQL = f"""
WITH r AS (SELECT *, {RAW_TS.replace('timestamp', 'requested_for')} AS target_time FROM requests)
SELECT request_id, line, target_time,
    CASE WHEN line IS NULL OR line NOT IN (SELECT line FROM line_info) THEN 'unknown_line'
         WHEN target_time IS NULL THEN 'bad_time'
         WHEN target_time < {AS_OF} THEN 'past_time'
         WHEN weather_forecast.temperature < -30 OR weather_forecast.temperature > 50 THEN 'temperature_range'
         WHEN weather_forecast.precipitation < 0 OR weather_forecast.precipitation > 200 THEN 'precipitation_range'
         WHEN weather_forecast.humidity < 0 OR weather_forecast.humidity > 100 THEN 'humidity_range' END AS error
FROM r
"""

HISTORY_AS_OF_SQL = f"""
WITH v AS (SELECT * FROM ({VALIDATE_REQUESTS_SQL}) WHERE error IS NULL),
clean AS ({CLEAN_OBSERVATIONS_SQL}),
cad AS ({CADENCE_SQL}),
r AS (SELECT CAST(greatest(1, floor(periods_per_hour)) AS INTEGER) AS r1, CAST(greatest(1, floor(3 * periods_per_hour)) AS INTEGER) AS r3,
             CAST(greatest(1, floor(12 * periods_per_hour)) AS INTEGER) AS r12 FROM cad),
h AS (
    SELECT v.request_id, c.delay_minutes AS y, CASE WHEN c.status IS NOT DISTINCT FROM 'Good Service' THEN 0.0 ELSE 1.0 END AS dis,
        row_number() OVER (PARTITION BY v.request_id ORDER BY c.timestamp DESC) AS k
    FROM v JOIN clean c ON c.line = v.line AND c.timestamp < v.target_time AND c.delay_minutes IS NOT NULL
),
a AS (
    SELECT request_id,
        coalesce(max(y) FILTER (WHERE k = r1), arg_max(y, k)) AS lag_delay_1,
        coalesce(max(y) FILTER (WHERE k = r3), arg_max(y, k)) AS lag_delay_3,
        avg(y) FILTER (WHERE k <= r3) AS rolling_mean_delay_3,
        avg(y) FILTER (WHERE k <= r12) AS rolling_mean_delay_12,
        coalesce(stddev_samp(y) FILTER (WHERE k <= r12), 0.0) AS rolling_std_delay_12,
        avg(dis) FILTER (WHERE k <= 12) AS recent_disruption_rate
    FROM h, r GROUP BY request_id
)
SELECT v.request_id, coalesce(a.lag_delay_1, 2.0) AS lag_delay_1, coalesce(a.lag_delay_3, 2.0) AS lag_delay_3,
    coalesce(a.rolling_mean_delay_3, 2.0) AS rolling_mean_delay_3, coalesce(a.rolling_mean_delay_12, 2.0) AS rolling_mean_delay_12,
    coalesce(a.rolling_std_delay_12, 1.0) AS rolling_std_delay_12, coalesce(a.recent_disruption_rate, 0.2) AS recent_disruption_rate
FROM v LEFT JOIN a USING (request_id)
"""

_SCORE = f"""
clean AS ({CLEAN_OBSERVATIONS_SQL}),
lv AS (SELECT line, arg_max(delay_minutes, timestamp) AS v FROM clean WHERE delay_minutes IS NOT NULL GROUP BY line),
mu AS (SELECT avg(delay_minutes) AS m FROM clean WHERE delay_minutes IS NOT NULL),
q AS ({RESIDUAL_QUANTILES_SQL}),
g AS (SELECT max(q025) AS gq025, max(q975) AS gq975 FROM q WHERE line IS NULL),
run AS (SELECT max(run_id) AS run_id FROM run_predictions),
"""


def _scored(rows: str, cols: str) -> str:
    return f"""
WITH {rows},
{_SCORE}
p AS (
    SELECT x.*, greatest(coalesce(lv.v, mu.m), 0.0) AS pv, coalesce(ql.q025, g.gq025, -2.94) AS lo, coalesce(ql.q975, g.gq975, 2.94) AS hi
    FROM x LEFT JOIN lv ON lv.line = x.line LEFT JOIN q ql ON ql.line = x.line CROSS JOIN mu CROSS JOIN g
)
SELECT {cols}, round(pv, 2) AS predicted_delay, round(greatest(pv + lo, 0.0), 2) AS lower, round(greatest(pv + hi, 0.0), 2) AS upper,
    CASE WHEN pv < 3 THEN 'Good Service' WHEN pv < 10 THEN 'Minor Delays' ELSE 'Severe Delays' END AS status, (SELECT run_id FROM run) AS run_id
FROM p
"""


SCORE_REQUESTS_SQL = _scored(f"x AS (SELECT request_id, line, target_time FROM ({VALIDATE_REQUESTS_SQL}) WHERE error IS NULL)", "request_id, line, target_time")

FORECAST_HORIZON_SQL = _scored(
    f"x AS (SELECT li.line, {AS_OF} + i * INTERVAL 60 MINUTE AS target_time FROM (SELECT DISTINCT line FROM line_info) li, range(1, 25) t(i))",
    "line, target_time",
)

STREAM_PROGRESS_SQL = f"""
WITH p AS (SELECT line, {RAW_TS} AS ts FROM observations)
SELECT line, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
    CASE WHEN max(ts) > min(ts) THEN count(*) / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 3600000000.0) ELSE 0.0 END AS rate_per_hour
FROM p WHERE ts IS NOT NULL GROUP BY line
"""

VERIFY_REQUESTS_SQL = f"""
WITH v AS (SELECT c.request_id, c.line, c.target_time, r.submitted_at
           FROM ({VALIDATE_REQUESTS_SQL.replace(AS_OF, "submitted_at")}) c JOIN requests r USING (request_id) WHERE error IS NULL),
clean AS ({CLEAN_OBSERVATIONS_SQL}),
after AS (SELECT v.request_id, arg_max(struct_pack(d := c.delay_minutes), c.timestamp).d AS actual FROM v JOIN clean c
          ON c.line = v.line AND c.timestamp <= v.target_time AND c.timestamp > v.target_time - INTERVAL 15 MINUTE GROUP BY v.request_id),
known AS (SELECT v.request_id, arg_max(c.delay_minutes, c.timestamp) AS predicted FROM v JOIN clean c
          ON c.line = v.line AND c.timestamp < v.submitted_at AND c.delay_minutes IS NOT NULL GROUP BY v.request_id),
e AS (SELECT run_id, line, actual - pred_best AS e FROM run_predictions),
ql AS (SELECT run_id, line, quantile_cont(e, 0.025) AS lo, quantile_cont(e, 0.975) AS hi FROM e GROUP BY run_id, line HAVING count(*) >= 10),
qr AS (SELECT run_id, quantile_cont(e, 0.025) AS lo, quantile_cont(e, 0.975) AS hi FROM e GROUP BY run_id),
x AS (SELECT v.*, (SELECT max(run_id) FROM run_predictions WHERE run_id <= 'run_' || strftime(v.submitted_at, '%Y%m%d_%H%M%S')) AS run_id FROM v),
o AS (
    SELECT x.*, actual, predicted, greatest(0.0, predicted + coalesce(ql.lo, qr.lo, -2.94)) AS lower, greatest(0.0, predicted + coalesce(ql.hi, qr.hi, 2.94)) AS upper
    FROM x JOIN after USING (request_id) JOIN known USING (request_id)
    LEFT JOIN ql ON ql.run_id = x.run_id AND ql.line = x.line LEFT JOIN qr ON qr.run_id = x.run_id
    WHERE actual IS NOT NULL AND predicted IS NOT NULL
)
SELECT request_id, line, target_time, (epoch_us(target_time) - epoch_us(submitted_at)) // 60000000 AS lead_minutes, run_id, predicted, lower, upper, actual,
    actual BETWEEN lower AND upper AS covered
FROM o
"""

SCORING_SQL = {
    "verify_requests": VERIFY_REQUESTS_SQL,
    "validate_requests": VALIDATE_REQUESTS_SQL,
    "history_as_of": HISTORY_AS_OF_SQL,
    "score_requests": SCORE_REQUESTS_SQL,
    "forecast_horizon": FORECAST_HORIZON_SQL,
}
