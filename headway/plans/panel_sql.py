"""Reference SQL (DuckDB dialect) for the panel jobs, used by the tests.

Each constant computes the same result as the job of the same name in
``headway.plans.panel_jobs``, written independently and plainly over views
named after the input tables.  They are tests, not an execution path.
"""

PARSED_OBSERVATIONS_SQL = r"""
SELECT
    CASE WHEN regexp_matches(trim(o.timestamp), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
         THEN try_cast(regexp_replace(replace(trim(o.timestamp), 'T', ' '), '(Z|[+-]\d{2}(:?\d{2})?)$', '') AS TIMESTAMP) END AS ts,
    o.line, o.status,
    CASE WHEN isnan(o.delay_minutes) THEN NULL ELSE o.delay_minutes END AS delay_minutes,
    CASE WHEN isnan(o.temp_c) THEN NULL ELSE o.temp_c END AS temp_c,
    CASE WHEN isnan(o.precipitation_mm) THEN NULL ELSE o.precipitation_mm END AS precipitation_mm,
    CASE WHEN isnan(o.humidity) THEN NULL ELSE o.humidity END AS humidity,
    CASE WHEN isnan(o.crowding_index) THEN NULL ELSE o.crowding_index END AS crowding_index,
    o.is_weekend, o.hour, o.day_of_week, o.month, o.peak_time, o.is_holiday
FROM observations o
"""

CLEAN_OBSERVATIONS_SQL = r"""
WITH parsed AS (""" + PARSED_OBSERVATIONS_SQL + r"""),
good AS (
    SELECT p.* FROM parsed p
    WHERE p.ts IS NOT NULL
      AND p.line IN (SELECT line FROM line_info)
      AND p.status IN ('Good Service', 'Minor Delays', 'Severe Delays')
      AND coalesce(p.delay_minutes >= 0, TRUE)
      AND coalesce(p.crowding_index BETWEEN 0 AND 1, TRUE)
),
ranked AS (
    SELECT g.*, row_number() OVER (
        PARTITION BY ts, line
        ORDER BY delay_minutes DESC NULLS LAST, status DESC NULLS LAST, temp_c DESC NULLS LAST, precipitation_mm DESC NULLS LAST,
                 humidity DESC NULLS LAST, crowding_index DESC NULLS LAST, is_weekend DESC, hour DESC, day_of_week DESC, month DESC,
                 peak_time DESC, is_holiday DESC) AS rn
    FROM good g
)
SELECT ts AS timestamp, line, status, delay_minutes, temp_c, precipitation_mm, humidity, crowding_index,
       is_weekend, hour, day_of_week, month, peak_time, is_holiday
FROM ranked WHERE rn = 1
"""

VALIDATE_OBSERVATIONS_SQL = r"""
WITH p AS (""" + PARSED_OBSERVATIONS_SQL + r"""),
f AS (
    SELECT
        count(*) FILTER (WHERE ts IS NULL) AS bad_time,
        count(*) FILTER (WHERE line IS NULL) AS null_line,
        count(*) FILTER (WHERE line IS NOT NULL AND line NOT IN (SELECT line FROM line_info)) AS unknown_line,
        count(*) FILTER (WHERE status IS NULL) AS null_status,
        count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('Good Service', 'Minor Delays', 'Severe Delays')) AS unknown_status,
        count(*) FILTER (WHERE delay_minutes < 0) AS negative_delay,
        count(*) FILTER (WHERE crowding_index < 0 OR crowding_index > 1) AS crowding_range,
        count(*) FILTER (WHERE temp_c < -5 OR temp_c > 35) AS temperature_range
    FROM p
)
SELECT 'bad_time' AS rule, 'error' AS severity, bad_time AS n FROM f UNION ALL
SELECT 'null_line', 'error', null_line FROM f UNION ALL
SELECT 'unknown_line', 'error', unknown_line FROM f UNION ALL
SELECT 'null_status', 'error', null_status FROM f UNION ALL
SELECT 'unknown_status', 'error', unknown_status FROM f UNION ALL
SELECT 'negative_delay', 'error', negative_delay FROM f UNION ALL
SELECT 'crowding_range', 'error', crowding_range FROM f UNION ALL
SELECT 'temperature_range', 'warning', temperature_range FROM f
"""

CADENCE_SQL = r"""
WITH clean AS (""" + CLEAN_OBSERVATIONS_SQL + r"""),
steps AS (
    SELECT (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY line ORDER BY timestamp))) / 60000000.0 AS step FROM clean
),
m AS (SELECT median(step) AS median_step_minutes FROM steps WHERE step IS NOT NULL)
SELECT median_step_minutes,
       CASE WHEN median_step_minutes IS NULL OR median_step_minutes = 0 THEN 1.0 ELSE 60.0 / median_step_minutes END AS periods_per_hour
FROM m
"""

FEATURE_TABLE_SQL = r"""
WITH clean AS (""" + CLEAN_OBSERVATIONS_SQL + r"""),
cad AS (""" + CADENCE_SQL.replace("WITH clean AS (" + CLEAN_OBSERVATIONS_SQL + "),", "WITH") + r"""),
r AS (
    SELECT CAST(greatest(1, floor(1 * periods_per_hour)) AS INTEGER) AS r1,
           CAST(greatest(1, floor(3 * periods_per_hour)) AS INTEGER) AS r3,
           CAST(greatest(1, floor(12 * periods_per_hour)) AS INTEGER) AS r12
    FROM cad
),
net AS (
    SELECT timestamp, sum(delay_minutes) AS s, sum(delay_minutes * delay_minutes) AS q, count(delay_minutes) AS ny,
           sum(CASE WHEN status IS NOT DISTINCT FROM 'Good Service' THEN 0 ELSE 1 END) AS d, count(*) AS nr
    FROM clean GROUP BY timestamp
),
base AS (
    SELECT c.*, r.r1, r.r3, r.r12,
        CASE WHEN c.status IS NOT DISTINCT FROM 'Good Service' THEN 0 ELSE 1 END AS dis,
        CASE WHEN c.delay_minutes IS NOT NULL THEN (n.s - c.delay_minutes) / greatest(n.ny - 1, 1) END AS net_avg,
        CASE WHEN c.delay_minutes IS NULL THEN NULL WHEN n.ny <= 2 THEN 0.0
             ELSE sqrt(greatest((n.q - c.delay_minutes * c.delay_minutes) / greatest(n.ny - 1, 1)
                                - ((n.s - c.delay_minutes) / greatest(n.ny - 1, 1)) ^ 2, 0)) END AS net_vol,
        (n.d - CASE WHEN c.status IS NOT DISTINCT FROM 'Good Service' THEN 0 ELSE 1 END) / CAST(greatest(n.nr - 1, 1) AS DOUBLE) AS net_ratio
    FROM clean c JOIN net n USING (timestamp) CROSS JOIN r
),
hist AS (
    SELECT b.*,
        lag(delay_minutes, r1) OVER w AS lag_delay_1,
        lag(delay_minutes, r3) OVER w AS lag_delay_3,
        avg(delay_minutes) OVER (w ROWS BETWEEN r3 PRECEDING AND 1 PRECEDING) AS rolling_mean_delay_3,
        avg(delay_minutes) OVER (w ROWS BETWEEN r12 PRECEDING AND 1 PRECEDING) AS rolling_mean_delay_12,
        stddev_samp(delay_minutes) OVER (w ROWS BETWEEN r12 PRECEDING AND 1 PRECEDING) AS rolling_std_delay_12,
        avg(dis) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS recent_disruption_rate,
        temp_c - lag(temp_c, r1) OVER w AS temp_delta_1h,
        precipitation_mm - lag(precipitation_mm, r1) OVER w AS precipitation_delta_1h,
        lag(net_avg, 1) OVER w AS network_avg_delay,
        lag(net_vol, 1) OVER w AS network_delay_volatility,
        lag(net_ratio, 1) OVER w AS lines_disrupted_ratio,
        CAST(lag(CASE WHEN net_ratio >= 0.5 THEN 1 ELSE 0 END, 1) OVER w AS INTEGER) AS is_network_wide_disruption
    FROM base b
    WINDOW w AS (PARTITION BY line ORDER BY timestamp)
),
mp AS (SELECT CAST(max(peak_tph) AS DOUBLE) AS max_peak FROM line_info)
SELECT h.timestamp, h.line, h.status, h.delay_minutes, h.temp_c, h.precipitation_mm, h.humidity, h.crowding_index,
    h.is_weekend, h.hour, h.day_of_week, h.month, h.peak_time, h.is_holiday,
    h.lag_delay_1, h.lag_delay_3, h.rolling_mean_delay_3, h.rolling_mean_delay_12, h.rolling_std_delay_12,
    h.recent_disruption_rate, h.temp_delta_1h, h.precipitation_delta_1h,
    h.crowding_index * h.peak_time AS crowding_x_peak,
    h.precipitation_mm / (abs(h.temp_c) + 1) AS precipitation_x_temp,
    h.network_avg_delay, h.network_delay_volatility, h.lines_disrupted_ratio, h.is_network_wide_disruption,
    sin(2 * pi() * h.hour / 24) AS hour_sin, cos(2 * pi() * h.hour / 24) AS hour_cos,
    CASE WHEN h.hour >= 22 THEN 1 ELSE 0 END AS is_late_night,
    CASE WHEN h.hour < 6 THEN 1 ELSE 0 END AS is_early_morning,
    coalesce(CAST(li.line_length_km AS DOUBLE), 0) AS line_length_km,
    coalesce(CAST(li.n_stations AS DOUBLE), 0) AS n_stations,
    coalesce(CAST(li.n_interchange_stations AS DOUBLE), 0) AS n_interchange_stations,
    coalesce(CAST(li.is_deep_tube AS DOUBLE), 0) AS is_deep_tube,
    coalesce(CAST(li.zone_coverage AS DOUBLE), 0) AS zone_coverage,
    CASE WHEN h.peak_time = 1 THEN coalesce(CAST(li.peak_tph AS DOUBLE), 12.0) ELSE coalesce(CAST(li.offpeak_tph AS DOUBLE), 8.0) END AS trains_per_hour,
    60.0 / CASE WHEN h.peak_time = 1 THEN coalesce(CAST(li.peak_tph AS DOUBLE), 12.0) ELSE coalesce(CAST(li.offpeak_tph AS DOUBLE), 8.0) END AS service_headway_min,
    h.crowding_index * CASE WHEN h.peak_time = 1 THEN coalesce(CAST(li.peak_tph AS DOUBLE), 12.0) ELSE coalesce(CAST(li.offpeak_tph AS DOUBLE), 8.0) END / mp.max_peak AS capacity_pressure
FROM hist h LEFT JOIN line_info li ON h.line = li.line CROSS JOIN mp
"""


# Feature-table columns computed by each feature query.
FEATURE_GROUPS = {
    "lag_features": ["lag_delay_1", "lag_delay_3"],
    "rolling_mean": ["rolling_mean_delay_3", "rolling_mean_delay_12"],
    "rolling_std": ["rolling_std_delay_12"],
    "disruption_rate": ["recent_disruption_rate"],
    "weather_deltas": ["temp_delta_1h", "precipitation_delta_1h"],
    "interaction_features": ["crowding_x_peak", "precipitation_x_temp"],
    "network_delay": ["network_avg_delay", "network_delay_volatility"],
    "network_disruption": ["lines_disrupted_ratio", "is_network_wide_disruption"],
    "time_of_day_features": ["hour_sin", "hour_cos", "is_late_night", "is_early_morning"],
    "topology_features": ["line_length_km", "n_stations", "n_interchange_stations", "is_deep_tube", "zone_coverage"],
    "frequency_features": ["trains_per_hour", "service_headway_min", "capacity_pressure"],
}


def feature_subset_sql(*columns: str) -> str:
    """Reference SQL for one group of feature-table columns, keyed by (timestamp, line)."""
    return "SELECT timestamp, line, " + ", ".join(columns) + " FROM (" + FEATURE_TABLE_SQL + ")"


RAW_TS = r"""CASE WHEN regexp_matches(trim(timestamp), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
     THEN try_cast(regexp_replace(replace(trim(timestamp), 'T', ' '), '(Z|[+-]\d{2}(:?\d{2})?)$', '') AS TIMESTAMP) END"""

PROFILE_COLUMNS_SQL = "WITH t AS (SELECT count(*) AS total FROM observations)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{ty}' AS data_type, count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if ty == 'double' else ''}) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if ty == 'double' else ''}) / (SELECT total FROM t) AS null_share FROM observations"
    for c, ty in [("timestamp", "string"), ("line", "string"), ("status", "string"), ("delay_minutes", "double"), ("temp_c", "double"),
                  ("precipitation_mm", "double"), ("humidity", "double"), ("crowding_index", "double"), ("is_weekend", "int"), ("hour", "int"),
                  ("day_of_week", "int"), ("month", "int"), ("peak_time", "int"), ("is_holiday", "int")]
)

DUPLICATE_KEYS_SQL = """
WITH p AS (SELECT *, """ + RAW_TS + """ AS ts FROM observations)
SELECT ts AS timestamp, line, count(*) AS n_rows,
    count(DISTINCT (timestamp, line, status, delay_minutes, temp_c, precipitation_mm, humidity, crowding_index, is_weekend, hour, day_of_week, month, peak_time, is_holiday)) AS n_distinct
FROM p WHERE ts IS NOT NULL GROUP BY ts, line HAVING count(*) > 1
"""

QUALITY_REPORT_SQL = """
WITH p AS (SELECT *, """ + RAW_TS + """ AS ts FROM observations),
d AS (SELECT coalesce(sum(n_rows), 0) AS dup FROM (SELECT count(*) AS n_rows FROM p WHERE ts IS NOT NULL GROUP BY ts, line HAVING count(*) > 1)),
a AS (
    SELECT count(*) AS total_rows,
        sum((timestamp IS NULL)::INT + (line IS NULL)::INT + (status IS NULL)::INT
            + (delay_minutes IS NULL OR isnan(delay_minutes))::INT + (temp_c IS NULL OR isnan(temp_c))::INT
            + (precipitation_mm IS NULL OR isnan(precipitation_mm))::INT + (humidity IS NULL OR isnan(humidity))::INT
            + (crowding_index IS NULL OR isnan(crowding_index))::INT + (is_weekend IS NULL)::INT + (hour IS NULL)::INT
            + (day_of_week IS NULL)::INT + (month IS NULL)::INT + (peak_time IS NULL)::INT + (is_holiday IS NULL)::INT) AS total_nulls,
        count(*) FILTER (WHERE NOT isnan(delay_minutes) AND delay_minutes < 0) AS negative_delay,
        count(*) FILTER (WHERE NOT isnan(crowding_index) AND (crowding_index < 0 OR crowding_index > 1)) AS crowding_out_of_range,
        count(*) FILTER (WHERE NOT isnan(humidity) AND (humidity < 0 OR humidity > 100)) AS humidity_out_of_range,
        count(*) FILTER (WHERE ts IS NULL) AS bad_time
    FROM p
)
SELECT 'total_rows' AS metric, total_rows AS value FROM a UNION ALL
SELECT 'total_nulls', total_nulls FROM a UNION ALL
SELECT 'duplicate_key_rows', dup FROM d UNION ALL
SELECT 'negative_delay', negative_delay FROM a UNION ALL
SELECT 'crowding_out_of_range', crowding_out_of_range FROM a UNION ALL
SELECT 'humidity_out_of_range', humidity_out_of_range FROM a UNION ALL
SELECT 'bad_time', bad_time FROM a
"""

STATUS_DISTRIBUTION_SQL = """
SELECT status, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM observations) AS pct FROM observations GROUP BY status
"""

LINE_COVERAGE_SQL = """
WITH c AS (SELECT li.line, count(o.line) AS n_rows FROM (SELECT DISTINCT line FROM line_info) li LEFT JOIN observations o ON o.line = li.line GROUP BY li.line)
SELECT line, n_rows, coalesce(n_rows / nullif((SELECT max(n_rows) FROM c), 0), 0.0) AS coverage FROM c
"""

OBSERVATION_SUMMARY_SQL = "WITH clean AS (" + CLEAN_OBSERVATIONS_SQL + """)
SELECT min(temp_c) AS temp_min, max(temp_c) AS temp_max, avg(temp_c) AS temp_mean,
    min(precipitation_mm) AS precip_min, max(precipitation_mm) AS precip_max, avg(precipitation_mm) AS precip_mean,
    min(humidity) AS humidity_min, max(humidity) AS humidity_max, avg(humidity) AS humidity_mean,
    100.0 * count(*) FILTER (WHERE precipitation_mm > 0) / nullif(count(precipitation_mm), 0) AS rain_pct,
    avg(delay_minutes) AS delay_mean, median(delay_minutes) AS delay_median, max(delay_minutes) AS delay_max, stddev_samp(delay_minutes) AS delay_std
FROM clean
"""

COLLECTION_GAPS_SQL = "WITH clean AS (" + CLEAN_OBSERVATIONS_SQL + """),
s AS (SELECT line, lag(timestamp) OVER (PARTITION BY line ORDER BY timestamp) AS gap_start, timestamp AS gap_end FROM clean)
SELECT line, gap_start, gap_end, round((epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0, 1) AS gap_minutes
FROM s WHERE epoch_us(gap_end) - epoch_us(gap_start) > 30 * 60000000
"""

LONGEST_GAPS_SQL = "WITH g AS (" + COLLECTION_GAPS_SQL.replace(
    "round((epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0, 1) AS gap_minutes",
    "round((epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0, 1) AS gap_minutes, epoch_us(gap_end) - epoch_us(gap_start) AS us",
) + """)
SELECT CAST(row_number() OVER (ORDER BY us DESC, line, gap_end) AS INTEGER) AS rank, line, gap_start, gap_end, gap_minutes
FROM g ORDER BY us DESC, line, gap_end LIMIT 5
"""

COLLECTION_PROGRESS_SQL = "WITH clean AS (" + CLEAN_OBSERVATIONS_SQL + """),
a AS (SELECT count(*) AS n_rows, min(timestamp) AS first_ts, max(timestamp) AS last_ts, list_sort(list(DISTINCT line)) AS lines FROM clean),
b AS (SELECT *, last_ts + INTERVAL 10 MINUTE AS as_of_ts,
        (epoch_us(last_ts) - epoch_us(first_ts)) / 3600000000.0 AS span_h,
        (epoch_us(last_ts + INTERVAL 10 MINUTE) - epoch_us(first_ts)) / 3600000000.0 AS now_h FROM a),
c AS (SELECT *, CASE WHEN span_h > 0 THEN n_rows / span_h ELSE 0.0 END AS span_rate, greatest(14784 - n_rows, 0) AS remaining FROM b)
SELECT n_rows, least(100.0, 100.0 * n_rows / 14784) AS pct_of_target, first_ts, last_ts, span_rate,
    CASE WHEN now_h > 0 THEN n_rows / now_h ELSE 0.0 END AS now_rate, remaining,
    CASE WHEN span_rate > 0 THEN remaining / span_rate END AS eta_hours, len(lines) AS n_lines, lines,
    (epoch_us(as_of_ts) - epoch_us(last_ts)) < 30 * 60000000 AS active
FROM c
"""

LEAKAGE_AUDIT_SQL = "WITH f AS (" + FEATURE_TABLE_SQL + """),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY timestamp) AS rn FROM f) WHERE rn = 1)
""" + "\nUNION ALL\n".join(
    f"SELECT line, '{c}' AS feature, CAST({c} AS DOUBLE) AS value_on_first_row, {c} IS NOT NULL AS leaked FROM first"
    for c in ["lag_delay_1", "lag_delay_3", "rolling_mean_delay_3", "rolling_mean_delay_12", "rolling_std_delay_12", "recent_disruption_rate"]
)

MISSING_DIMENSION_KEYS_SQL = """
SELECT DISTINCT 'line_info' AS missing_from, line AS key, 'observations' AS source FROM observations
WHERE line IS NOT NULL AND line NOT IN (SELECT line FROM line_info)
UNION ALL
SELECT DISTINCT 'line_info', feed_id, 'status_feed' FROM status_feed WHERE feed_id NOT IN (SELECT feed_id FROM line_info)
UNION ALL
SELECT DISTINCT 'line_stations', line, 'line_info' FROM line_info WHERE line NOT IN (SELECT line FROM line_stations)
"""

CALENDAR_FEATURES_SQL = "WITH clean AS (" + CLEAN_OBSERVATIONS_SQL + """),
c AS (
    SELECT c.timestamp, c.line,
        CAST(hour(c.timestamp) AS INTEGER) AS h, CAST(isodow(c.timestamp) - 1 AS INTEGER) AS dow, CAST(month(c.timestamp) AS INTEGER) AS m,
        CASE WHEN isodow(c.timestamp) - 1 >= 5 THEN 1 ELSE 0 END AS wk,
        CASE WHEN hour(c.timestamp) IN (7, 8, 9, 16, 17, 18) THEN 1 ELSE 0 END AS pk,
        CASE WHEN CAST(c.timestamp AS DATE) IN (SELECT holiday_date FROM holidays) THEN 1 ELSE 0 END AS hol,
        c.hour, c.day_of_week, c.month, c.is_weekend, c.peak_time, c.is_holiday
    FROM clean c
)
SELECT timestamp, line, h AS hour, dow AS day_of_week, m AS month, wk AS is_weekend, pk AS peak_time, hol AS is_holiday,
    (h <> hour OR dow <> day_of_week OR m <> month OR wk <> is_weekend OR pk <> peak_time OR hol <> is_holiday) AS mismatch
FROM c
"""

FILL_MISSING_CROWDING_SQL = "WITH clean AS (" + CLEAN_OBSERVATIONS_SQL + """)
SELECT c.timestamp, c.line,
    CASE WHEN c.crowding_index IS NOT NULL THEN c.crowding_index ELSE round(least(greatest(
        (5 * coalesce(li.crowding_weight, 0.05) + CASE WHEN c.peak_time = 1 THEN 0.35 WHEN c.hour BETWEEN 10 AND 15 THEN 0.15 ELSE 0 END)
        * CASE WHEN c.is_holiday = 1 THEN 0.4 WHEN c.is_weekend = 1 THEN 0.6 ELSE 1 END, 0), 1), 3) END AS crowding_index,
    c.crowding_index IS NULL AS imputed
FROM clean c LEFT JOIN line_info li ON li.line = c.line
"""

STATUS_BANDS_SQL = "WITH clean AS (" + CLEAN_OBSERVATIONS_SQL + """)
SELECT timestamp, line, delay_minutes,
    CASE WHEN delay_minutes IS NULL THEN NULL WHEN delay_minutes < 3 THEN 'Good Service' WHEN delay_minutes < 10 THEN 'Minor Delays' ELSE 'Severe Delays' END AS status3,
    CASE WHEN delay_minutes IS NULL THEN NULL WHEN delay_minutes < 2 THEN 'Good Service' WHEN delay_minutes < 5 THEN 'Minor Delays'
         WHEN delay_minutes < 10 THEN 'Moderate Delays' ELSE 'Severe Delays' END AS status4
FROM clean
"""

PER_LINE_SPLIT_SQL = f"""
WITH c AS ({CLEAN_OBSERVATIONS_SQL}), n AS (
  SELECT timestamp, line, row_number() OVER (PARTITION BY line ORDER BY timestamp) - 1 AS row_index, count(*) OVER (PARTITION BY line) AS n FROM c)
SELECT timestamp, line, row_index, CASE WHEN row_index < n * 8 // 10 THEN 'train' ELSE 'test' END AS split FROM n
"""

DISRUPTION_EPISODES_SQL = f"""
WITH c AS ({CLEAN_OBSERVATIONS_SQL}), r AS (
  SELECT *, status IS DISTINCT FROM 'Good Service' AS bad, lag(timestamp) OVER w AS before, lag(status IS DISTINCT FROM 'Good Service') OVER w AS bad_before,
    lead(timestamp) OVER w AS after, lead(status) OVER w AS status_after FROM c WINDOW w AS (PARTITION BY line ORDER BY timestamp)),
e AS (
  SELECT *, sum(CASE WHEN bad_before AND timestamp - before <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END) OVER (PARTITION BY line ORDER BY timestamp) AS episode
  FROM r WHERE bad)
SELECT line, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS n_readings, max(status) AS worst_status, max(delay_minutes) AS max_delay,
  avg(delay_minutes) AS mean_delay, coalesce(bool_or(status_after = 'Good Service' AND after - timestamp <= INTERVAL 30 MINUTE), false) AS recovered
FROM e GROUP BY line, episode
"""

QUALITY_SQL = {
    "profile_columns": PROFILE_COLUMNS_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "status_distribution": STATUS_DISTRIBUTION_SQL,
    "line_coverage": LINE_COVERAGE_SQL,
    "observation_summary": OBSERVATION_SUMMARY_SQL,
    "collection_gaps": COLLECTION_GAPS_SQL,
    "longest_gaps": LONGEST_GAPS_SQL,
    "disruption_episodes": DISRUPTION_EPISODES_SQL,
    "per_line_split": PER_LINE_SPLIT_SQL,
    "collection_progress": COLLECTION_PROGRESS_SQL,
    "leakage_audit": LEAKAGE_AUDIT_SQL,
    "missing_dimension_keys": MISSING_DIMENSION_KEYS_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "fill_missing_crowding": FILL_MISSING_CROWDING_SQL,
    "status_bands": STATUS_BANDS_SQL,
    "feature_table": FEATURE_TABLE_SQL,
}
