"""Reference SQL (DuckDB dialect) for the run-prediction jobs, used by the tests.

Written independently from ``headway.plans.run_jobs``, over views named after
the input tables; the prediction column is ``pred_best``.
"""

LATEST = "(SELECT * FROM run_predictions WHERE run_id = (SELECT max(run_id) FROM run_predictions))"

REGRESSION_METRICS_SQL = f"""
WITH r AS (SELECT actual, pred_best AS p FROM {LATEST}),
m AS (SELECT avg(actual) AS am FROM r)
SELECT count(*) AS n, avg(abs(actual - p)) AS mae, sqrt(avg((actual - p) ^ 2)) AS rmse,
    CASE WHEN sum((actual - am) ^ 2) = 0 THEN CASE WHEN sum((actual - p) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1 - sum((actual - p) ^ 2) / sum((actual - am) ^ 2) END AS r2
FROM r, m
"""

MODEL_COMPARISON_SQL = f"""
WITH r AS (
    SELECT 'naive' AS model, actual, pred_naive AS p FROM {LATEST}
    UNION ALL SELECT 'ridge', actual, pred_ridge FROM {LATEST}
    UNION ALL SELECT 'best', actual, pred_best FROM {LATEST}
),
m AS (SELECT avg(actual) AS am FROM {LATEST}),
g AS (
    SELECT model, count(*) AS n, avg(abs(actual - p)) AS mae, sqrt(avg((actual - p) ^ 2)) AS rmse,
        CASE WHEN sum((actual - am) ^ 2) = 0 THEN CASE WHEN sum((actual - p) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
             ELSE 1 - sum((actual - p) ^ 2) / sum((actual - am) ^ 2) END AS r2
    FROM r, m GROUP BY model
)
SELECT g.model, g.n, g.mae, g.rmse, g.r2,
    CASE WHEN g.model = 'naive' THEN 0.0 ELSE 100 * (1 - g.mae / b.mae) END AS improvement_pct
FROM g, (SELECT mae FROM g WHERE model = 'naive') b
"""

PER_LINE_METRICS_SQL = f"""
WITH r AS (SELECT line, actual, pred_best AS p, avg(actual) OVER (PARTITION BY line) AS am FROM {LATEST}),
g AS (
    SELECT line, count(*) AS n, avg(abs(actual - p)) AS mae, sqrt(avg((actual - p) ^ 2)) AS rmse,
        CASE WHEN count(*) < 2 THEN NULL
             WHEN sum((actual - am) ^ 2) = 0 THEN CASE WHEN sum((actual - p) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
             ELSE 1 - sum((actual - p) ^ 2) / sum((actual - am) ^ 2) END AS r2
    FROM r GROUP BY line
),
o AS (SELECT avg(abs(actual - pred_best)) AS overall FROM {LATEST})
SELECT line, n, mae, rmse, r2, CAST(row_number() OVER (ORDER BY mae, line) AS INTEGER) AS rank, mae > overall AS above_overall
FROM g, o
"""

RESIDUAL_QUANTILES_SQL = f"""
WITH r AS (SELECT line, actual - pred_best AS e FROM {LATEST})
SELECT NULL AS line, count(*) AS n, quantile_cont(e, 0.025) AS q025, quantile_cont(e, 0.975) AS q975 FROM r
UNION ALL
SELECT line, count(*), quantile_cont(e, 0.025), quantile_cont(e, 0.975) FROM r GROUP BY line HAVING count(*) >= 10
"""

INTERVAL_CALIBRATION_SQL = """
WITH latest AS (SELECT max(run_id) AS id FROM run_predictions),
cal AS (SELECT actual - pred_best AS e FROM run_predictions, latest WHERE run_id < latest.id),
ev AS (SELECT actual, pred_best AS p FROM run_predictions, latest WHERE run_id = latest.id),
q AS (SELECT quantile_cont(e, [0.25, 0.75, 0.2, 0.8, 0.15, 0.85, 0.1, 0.9, 0.05, 0.95, 0.025, 0.975]) AS qs FROM cal),
lv AS (SELECT * FROM (VALUES (0, 0.5), (1, 0.6), (2, 0.7), (3, 0.8), (4, 0.9), (5, 0.95)) t(i, level)),
b AS (SELECT level, qs[2 * i + 1] AS lo, qs[2 * i + 2] AS hi FROM lv, q),
c AS (
    SELECT level, avg(CASE WHEN p + lo <= actual AND actual <= p + hi THEN 1.0 ELSE 0.0 END) AS coverage
    FROM ev, b GROUP BY level
),
g AS (SELECT level, coverage, coverage - level AS gap FROM c)
SELECT level, coverage, gap,
    CASE WHEN (SELECT avg(gap) FROM g) < -0.05 THEN 'over_confident' WHEN (SELECT avg(gap) FROM g) > 0.05 THEN 'under_confident' ELSE 'calibrated' END AS verdict
FROM g
"""

PER_LINE_HEAD_TO_HEAD_SQL = f"""
SELECT line, avg(abs(actual - pred_best)) AS mae_a, sqrt(avg((actual - pred_best) ^ 2)) AS rmse_a,
    avg(abs(actual - pred_naive)) AS mae_b, sqrt(avg((actual - pred_naive) ^ 2)) AS rmse_b,
    avg(abs(actual - pred_best)) - avg(abs(actual - pred_naive)) AS mae_diff
FROM {LATEST} GROUP BY line
"""

RESIDUAL_HISTOGRAM_SQL = f"""
WITH r AS (SELECT actual - pred_best AS e FROM {LATEST} WHERE actual - pred_best IS NOT NULL),
s AS (SELECT min(e) AS lo, max(e) AS hi, count(*) AS n, (max(e) - min(e)) / 50.0 AS w FROM r),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51)),
binned AS (
    SELECT CASE WHEN s.w = 0 THEN 1 ELSE (SELECT max(b.bin) FROM bins b WHERE r.e >= s.lo + (b.bin - 1) * s.w) END AS bin
    FROM r, s
),
c AS (SELECT bin, count(*) AS cnt FROM binned GROUP BY bin)
SELECT bins.bin, CASE WHEN s.w > 0 THEN s.lo + (bins.bin - 0.5) * s.w ELSE s.lo END AS center,
    coalesce(c.cnt, 0) AS count, CASE WHEN s.w > 0 THEN coalesce(c.cnt, 0) / (s.n * s.w) END AS density
FROM bins CROSS JOIN s LEFT JOIN c ON c.bin = bins.bin
WHERE s.n > 0 AND (s.w > 0 OR bins.bin = 1)
"""

FOUR_BAND = "CASE WHEN {x} IS NULL THEN NULL WHEN {x} < 2 THEN 'Good Service' WHEN {x} < 5 THEN 'Minor Delays' WHEN {x} < 10 THEN 'Moderate Delays' ELSE 'Severe Delays' END"
LABELS = "(SELECT unnest(['Good Service', 'Minor Delays', 'Moderate Delays', 'Severe Delays']) AS s)"

STATUS_CONFUSION_SQL = f"""
WITH r AS (SELECT {FOUR_BAND.format(x='actual')} AS a, {FOUR_BAND.format(x='pred_best')} AS p FROM {LATEST}),
grid AS (SELECT x.s AS actual_status, y.s AS predicted_status FROM {LABELS} x, {LABELS} y),
c AS (SELECT a, p, count(*) AS cnt FROM r GROUP BY a, p),
j AS (SELECT g.actual_status, g.predicted_status, coalesce(c.cnt, 0) AS count FROM grid g LEFT JOIN c ON c.a = g.actual_status AND c.p = g.predicted_status)
SELECT actual_status, predicted_status, count,
    coalesce(100.0 * count / nullif(sum(count) OVER (PARTITION BY actual_status), 0), 0.0) AS row_pct
FROM j
"""

RESIDUAL_SERIES_SQL = f"""
SELECT timestamp, line, actual, pred_best AS prediction, actual - pred_best AS error, abs(actual - pred_best) AS abs_error,
    CAST(row_number() OVER (PARTITION BY line ORDER BY timestamp) AS INTEGER) AS seq
FROM {LATEST}
"""

RUN_TABLES_SQL = f"SELECT run_id, timestamp, line, actual, pred_naive, pred_ridge, pred_best FROM {LATEST}"
SLICE_PREDICTIONS_SQL = RUN_TABLES_SQL

NETWORK_SNAPSHOT_SQL = f"""
WITH r AS {LATEST},
t AS (SELECT max(timestamp) AS snap_time FROM r),
g AS (SELECT line, avg(CASE WHEN timestamp = (SELECT snap_time FROM t) THEN pred_best END) AS now_mean, avg(pred_best) AS alltime FROM r GROUP BY line)
SELECT li.line, coalesce(g.now_mean, g.alltime, 0.0) AS predicted, g.now_mean IS NOT NULL AS at_time
FROM (SELECT DISTINCT line FROM line_info) li LEFT JOIN g ON g.line = li.line
"""

SNAPSHOT_STATUS_COUNTS_SQL = f"""
WITH s AS ({NETWORK_SNAPSHOT_SQL}),
c AS (SELECT {FOUR_BAND.format(x='predicted')} AS status, count(*) AS n FROM s GROUP BY 1)
SELECT l.s AS status, coalesce(c.n, 0) AS n, (SELECT count(*) FROM s WHERE predicted >= 5) AS n_at_least_5
FROM {LABELS} l LEFT JOIN c ON c.status = l.s
"""

STATION_DELAYS_SQL = f"""
WITH s AS ({NETWORK_SNAPSHOT_SQL}),
served AS (SELECT DISTINCT line, unnest(stations) AS station_id FROM line_stations),
j AS (SELECT served.station_id, served.line, coalesce(s.predicted, 0.0) AS p FROM served LEFT JOIN s ON s.line = served.line)
SELECT station_id, list_sort(list(line)) AS lines, CAST(count(*) AS INTEGER) AS n_lines, count(*) >= 2 AS is_interchange,
    avg(p) AS mean_delay, {FOUR_BAND.format(x='avg(p)')} AS status
FROM j GROUP BY station_id
"""

LINE_SUMMARY_SQL = f"""
SELECT line, avg(actual) AS actual_mean, median(actual) AS actual_median, stddev_samp(actual) AS actual_std, min(actual) AS actual_min, max(actual) AS actual_max,
    avg(pred_best) AS pred_mean, median(pred_best) AS pred_median, stddev_samp(pred_best) AS pred_std, min(pred_best) AS pred_min, max(pred_best) AS pred_max
FROM {LATEST} GROUP BY line
"""

LINE_HOUR_HEATMAP_SQL = "SELECT line, " + ", ".join(
    f"avg(CASE WHEN hour(timestamp) = {h} THEN pred_best END) AS h{h:02d}" for h in range(24)
) + f" FROM {LATEST} GROUP BY line"

HOURLY_PROFILE_SQL = f"""
SELECT line, CAST(hour(timestamp) AS INTEGER) AS hour, avg(actual) AS actual_mean, avg(pred_best) AS pred_mean, count(*) AS n
FROM {LATEST} GROUP BY line, hour(timestamp)
"""

RECENT_ERROR_BAND_SQL = f"""
WITH r AS (SELECT timestamp, line, actual, pred_best AS pred, row_number() OVER (PARTITION BY line ORDER BY timestamp DESC) AS k FROM {LATEST}),
kept AS (SELECT * FROM r WHERE k <= 96),
m AS (SELECT line, avg(abs(actual - pred)) AS mae FROM kept GROUP BY line)
SELECT timestamp, kept.line, actual, pred, pred - mae AS lower, pred + mae AS upper FROM kept JOIN m USING (line)
"""

LINE_LEADERBOARD_SQL = f"""
WITH g AS (SELECT line, avg(pred_best) AS pm, avg(actual) AS am, avg(abs(actual - pred_best)) AS mae, count(*) AS n FROM {LATEST} GROUP BY line),
j AS (
    SELECT li.line, coalesce(g.pm, 0.0) AS pred_mean, coalesce(g.am, 0.0) AS actual_mean, coalesce(g.mae, 0.0) AS mae, coalesce(g.n, 0) AS n
    FROM (SELECT DISTINCT line FROM line_info) li LEFT JOIN g ON g.line = li.line
)
SELECT line, pred_mean, actual_mean, mae, n, {FOUR_BAND.format(x='pred_mean')} AS status,
    CAST(row_number() OVER (ORDER BY pred_mean DESC, line) AS INTEGER) AS rank
FROM j
"""

SCORE_SCENARIOS_SQL = f"""
WITH r AS {LATEST},
med AS (SELECT line, median(pred_best) AS med, avg(pred_best) AS lm FROM r GROUP BY line),
hr AS (
    SELECT r.line, hour(r.timestamp) AS hour,
        avg(CASE WHEN hour(r.timestamp) IN (7, 8, 9, 16, 17, 18) THEN CASE WHEN r.pred_best > med.med THEN r.pred_best END ELSE r.pred_best END) AS hm
    FROM r JOIN med USING (line) GROUP BY r.line, hour(r.timestamp)
),
b AS (
    SELECT s.*, coalesce(hr.hm, med.lm) AS baseline
    FROM scenarios s LEFT JOIN hr ON hr.line = s.line AND hr.hour = s.hour LEFT JOIN med ON med.line = s.line
)
SELECT scenario_id, baseline,
    CASE WHEN baseline IS NULL THEN NULL ELSE greatest(baseline
        + CASE WHEN precipitation_mm > 5 THEN 0.08 * precipitation_mm ELSE 0 END
        + CASE WHEN temp_c > 28 OR temp_c < 2 THEN 0.05 * abs(temp_c - 15) ELSE 0 END
        - CASE WHEN is_holiday = 1 THEN 0.5 ELSE 0 END
        - CASE WHEN is_weekend = 1 THEN 0.3 ELSE 0 END, 0.0) END AS predicted
FROM b
"""

SENSITIVITY_SWEEP_SQL = f"""
WITH s AS ({SCORE_SCENARIOS_SQL})
SELECT scenario_id, 'rain' AS factor, i * 0.5 AS x, greatest(baseline + 0.08 * (i * 0.5), 0.0) AS predicted
FROM s, range(0, 41) t(i) WHERE baseline IS NOT NULL
UNION ALL
SELECT scenario_id, 'temperature', -5 + i * 0.5, greatest(baseline + 0.05 * abs(-5 + i * 0.5 - 15), 0.0)
FROM s, range(0, 81) t(i) WHERE baseline IS NOT NULL
"""

RESIDUAL_DEPENDENCE_SQL = f"""
WITH r AS (SELECT p.timestamp, p.line, round(p.actual - p.pred_best, 6) AS e FROM {LATEST} p JOIN line_stations USING (line)),
m AS (SELECT timestamp, count(*) AS n, avg(e) AS mean, min(e) = max(e) AS equal FROM r GROUP BY timestamp),
z AS (SELECT r.timestamp, r.line, r.e - m.mean AS z FROM r JOIN m USING (timestamp)),
s AS (SELECT DISTINCT line, unnest(stations) AS station FROM line_stations),
w AS (SELECT a.line AS i, b.line AS j, count(*) AS w FROM s a JOIN s b ON a.station = b.station AND a.line <> b.line GROUP BY a.line, b.line),
p AS (SELECT a.timestamp, sum(w) AS w, sum(w * a.z * b.z) AS wzz FROM w JOIN z a ON a.line = w.i JOIN z b ON b.line = w.j AND b.timestamp = a.timestamp GROUP BY a.timestamp),
q AS (SELECT timestamp, sum(z * z) AS zz FROM z GROUP BY timestamp)
SELECT m.timestamp, n AS n_lines, CASE WHEN NOT equal THEN n / w * wzz / zz END AS moran_i, CASE WHEN n > 1 THEN -1.0 / (n - 1) END AS expected
FROM m JOIN q USING (timestamp) LEFT JOIN p USING (timestamp)
"""

STATUS_PROBABILITIES_SQL = f"""
WITH e AS (SELECT line, actual - pred_best AS e FROM run_predictions WHERE run_id < (SELECT max(run_id) FROM run_predictions)),
enough AS (SELECT line FROM e GROUP BY line HAVING count(*) >= 10),
d AS (
    SELECT r.timestamp, r.line, round(r.pred_best + e.e, 6) AS d
    FROM {LATEST} r JOIN e ON e.line = r.line OR r.line NOT IN (SELECT line FROM enough)
)
SELECT timestamp, line, avg(CAST(d < 3 AS INTEGER)) AS p_good, avg(CAST(d >= 3 AND d < 10 AS INTEGER)) AS p_minor, avg(CAST(d >= 10 AS INTEGER)) AS p_severe
FROM d GROUP BY timestamp, line
"""

RUN_SQL = {
    "regression_metrics": REGRESSION_METRICS_SQL,
    "model_comparison": MODEL_COMPARISON_SQL,
    "per_line_metrics": PER_LINE_METRICS_SQL,
    "residual_quantiles": RESIDUAL_QUANTILES_SQL,
    "interval_calibration": INTERVAL_CALIBRATION_SQL,
    "per_line_head_to_head": PER_LINE_HEAD_TO_HEAD_SQL,
    "residual_histogram": RESIDUAL_HISTOGRAM_SQL,
    "status_confusion": STATUS_CONFUSION_SQL,
    "residual_series": RESIDUAL_SERIES_SQL,
    "run_tables": RUN_TABLES_SQL,
    "slice_predictions": SLICE_PREDICTIONS_SQL,
    "network_snapshot": NETWORK_SNAPSHOT_SQL,
    "snapshot_status_counts": SNAPSHOT_STATUS_COUNTS_SQL,
    "station_delays": STATION_DELAYS_SQL,
    "line_summary": LINE_SUMMARY_SQL,
    "line_hour_heatmap": LINE_HOUR_HEATMAP_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "recent_error_band": RECENT_ERROR_BAND_SQL,
    "line_leaderboard": LINE_LEADERBOARD_SQL,
    "score_scenarios": SCORE_SCENARIOS_SQL,
    "sensitivity_sweep": SENSITIVITY_SWEEP_SQL,
    "residual_dependence": RESIDUAL_DEPENDENCE_SQL,
    "status_probabilities": STATUS_PROBABILITIES_SQL,
}
