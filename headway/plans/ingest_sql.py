"""Reference SQL (DuckDB dialect) for the feed-ingestion jobs, used by the tests.

Written independently from ``headway.operators.ingest`` over views named
after the landed feed tables.
"""

from headway.plans.panel_sql import CLEAN_OBSERVATIONS_SQL

SNAP = "make_timestamp(epoch_us({c}) - epoch_us({c}) % 900000000)"
NUMERIC = "('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER')"

WORST_LINE_STATUS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (poll_id) poll_id, feed_id, polled_at, payload FROM status_feed ORDER BY poll_id),
j AS (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS js FROM p),
f AS (SELECT *, CASE WHEN json_type(js) = 'ARRAY' THEN json_extract(js, '$[0]') WHEN json_type(js) = 'OBJECT' THEN js END AS first FROM j),
l AS (SELECT *, CASE WHEN json_type(first) = 'OBJECT' AND json_type(first, '$.lineStatuses') = 'ARRAY' THEN json_extract(first, '$.lineStatuses') END AS ls FROM f),
e AS (
    SELECT poll_id, i,
        coalesce(TRY_CAST(json_extract_string(ls, '$[' || i || '].statusSeverity') AS INTEGER), 10) AS sev,
        json_extract_string(ls, '$[' || i || '].statusSeverityDescription') AS d
    FROM (SELECT poll_id, ls, unnest(range(CAST(json_array_length(ls) AS BIGINT))) AS i FROM l WHERE ls IS NOT NULL AND json_array_length(ls) > 0)
),
w AS (SELECT poll_id, arg_min(d, sev * 1000000 + i) AS d, count(*) AS n FROM e GROUP BY poll_id),
raw AS (
    SELECT l.poll_id, l.feed_id, l.polled_at, {SNAP.format(c='l.polled_at')} AS snapshot_time,
        CASE WHEN l.ls IS NULL THEN NULL WHEN json_array_length(l.ls) = 0 THEN 'Good Service' ELSE coalesce(w.d, 'Good Service') END AS raw_status
    FROM l LEFT JOIN w USING (poll_id)
)
SELECT raw.*, CASE WHEN raw.raw_status IS NULL THEN NULL ELSE coalesce(sl.status, 'Good Service') END AS status
FROM raw LEFT JOIN status_lookup sl ON sl.raw_status = raw.raw_status
"""

STATION_CROWDING_SQL = f"""
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM crowding_feed ORDER BY reading_id),
j AS (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS js FROM r)
SELECT reading_id, feed_id, station_id, polled_at, {SNAP.format(c='polled_at')} AS snapshot_time,
    CASE WHEN js IS NULL OR len(json_keys(js)) = 0 THEN NULL
         WHEN list_contains(json_keys(js), 'percentageOfBaseLine') THEN
            CASE WHEN TRY_CAST(json_extract_string(js, '$.percentageOfBaseLine') AS DOUBLE) IS NOT NULL THEN
                round(least(greatest(TRY_CAST(json_extract_string(js, '$.percentageOfBaseLine') AS DOUBLE) / 100, 0), 1), 3) END
         ELSE 0.0 END AS crowding
FROM j
"""

WEATHER_READINGS_SQL = f"""
WITH w AS (SELECT DISTINCT ON (weather_id) * FROM weather_feed ORDER BY weather_id),
j AS (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS js FROM w),
v AS (
    SELECT weather_id, polled_at,
        CASE WHEN json_type(js, '$.main.temp') IN {NUMERIC} THEN CAST(json_extract_string(js, '$.main.temp') AS DOUBLE) END AS t,
        CASE WHEN json_type(js, '$.main.humidity') IN {NUMERIC} THEN CAST(json_extract_string(js, '$.main.humidity') AS DOUBLE) END AS h,
        coalesce(CASE WHEN json_type(js, '$.rain."1h"') IN {NUMERIC} THEN CAST(json_extract_string(js, '$.rain."1h"') AS DOUBLE) END, 0)
        + coalesce(CASE WHEN json_type(js, '$.snow."1h"') IN {NUMERIC} THEN CAST(json_extract_string(js, '$.snow."1h"') AS DOUBLE) END, 0) AS p
    FROM j
)
SELECT weather_id, polled_at, {SNAP.format(c='polled_at')} AS snapshot_time, round(t, 2) AS temp_c, round(h, 2) AS humidity, round(p, 2) AS precipitation_mm
FROM v WHERE t IS NOT NULL AND h IS NOT NULL
"""

LINE_CROWDING_SQL = f"""
WITH r AS ({STATION_CROWDING_SQL}),
j AS (
    SELECT li.line, r.snapshot_time, r.crowding, len(ls.stations) AS k
    FROM r JOIN line_info li ON li.feed_id = r.feed_id JOIN line_stations ls ON ls.line = li.line
)
SELECT line, snapshot_time, count(crowding) AS n_reported,
    CASE WHEN count(crowding) >= greatest(1, floor(max(k) / 2)) THEN CAST((2 * sum(CAST(round(crowding * 1000) AS BIGINT)) + count(crowding)) // (2 * count(crowding)) AS DOUBLE) / 1000 END AS crowding_index
FROM j GROUP BY line, snapshot_time
"""

LATEST_WEATHER = f"""
SELECT snapshot_time, arg_max(temp_c, (polled_at, weather_id)) AS temp_c, arg_max(humidity, (polled_at, weather_id)) AS humidity,
    arg_max(precipitation_mm, (polled_at, weather_id)) AS precipitation_mm
FROM ({WEATHER_READINGS_SQL}) GROUP BY snapshot_time
"""

DELAY = """round(CASE {s} WHEN 'Good Service' THEN 1.0 WHEN 'Minor Delays' THEN 6.0 WHEN 'Severe Delays' THEN 25.0 END
    + coalesce(CASE WHEN {p} > 10 THEN 4.0 WHEN {p} > 2 THEN 1.25 ELSE 0 END, 0)
    + coalesce(CASE WHEN {t} < 0 OR {t} > 30 THEN 1.5 ELSE 0 END, 0), 2)"""

DELAY_ESTIMATE_FROM_STATUS_SQL = f"""
WITH s AS ({WORST_LINE_STATUS_SQL}),
w AS ({LATEST_WEATHER})
SELECT s.poll_id, s.feed_id, s.snapshot_time, s.status, {DELAY.format(s='s.status', p='w.precipitation_mm', t='w.temp_c')} AS delay_minutes
FROM s LEFT JOIN w ON w.snapshot_time = s.snapshot_time
WHERE s.status IS NOT NULL
"""

COLLECT_SNAPSHOTS_SQL = f"""
WITH s AS ({WORST_LINE_STATUS_SQL}),
latest AS (SELECT feed_id, snapshot_time, arg_max(status, (polled_at, poll_id)) AS status FROM s GROUP BY feed_id, snapshot_time),
w AS ({LATEST_WEATHER}),
c AS ({LINE_CROWDING_SQL}),
rows AS (
    SELECT li.line, l.snapshot_time, l.status, w.temp_c, w.precipitation_mm, w.humidity, c.crowding_index AS measured, li.crowding_weight,
        CAST(hour(l.snapshot_time) AS INTEGER) AS hour, CAST(isodow(l.snapshot_time) - 1 AS INTEGER) AS day_of_week,
        CAST(month(l.snapshot_time) AS INTEGER) AS month
    FROM latest l JOIN line_info li ON li.feed_id = l.feed_id JOIN w ON w.snapshot_time = l.snapshot_time
    LEFT JOIN c ON c.line = li.line AND c.snapshot_time = l.snapshot_time
    WHERE l.status IS NOT NULL
),
cal AS (
    SELECT *, CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS is_weekend, CASE WHEN hour IN (7, 8, 9, 16, 17, 18) THEN 1 ELSE 0 END AS peak_time,
        CASE WHEN CAST(snapshot_time AS DATE) IN (SELECT holiday_date FROM holidays) THEN 1 ELSE 0 END AS is_holiday
    FROM rows
)
SELECT snapshot_time AS timestamp, line, status, {DELAY.format(s='status', p='precipitation_mm', t='temp_c')} AS delay_minutes,
    temp_c, precipitation_mm, humidity,
    coalesce(measured, round(least(greatest((5 * coalesce(crowding_weight, 0.05) + CASE WHEN peak_time = 1 THEN 0.35 WHEN hour BETWEEN 10 AND 15 THEN 0.15 ELSE 0 END)
        * CASE WHEN is_holiday = 1 THEN 0.4 WHEN is_weekend = 1 THEN 0.6 ELSE 1 END, 0), 1), 3)) AS crowding_index,
    is_weekend, hour, day_of_week, month, peak_time, is_holiday
FROM cal
"""

REPAIR_PANEL_SQL = f"""
WITH c AS ({CLEAN_OBSERVATIONS_SQL}),
f AS ({COLLECT_SNAPSHOTS_SQL}),
j AS (SELECT c, f FROM c LEFT JOIN f ON f.line = c.line AND f.timestamp = time_bucket(INTERVAL 15 minutes, c.timestamp))
SELECT c.timestamp AS timestamp, c.line AS line, c.status AS status,
    coalesce(c.delay_minutes, f.delay_minutes) AS delay_minutes, coalesce(c.temp_c, f.temp_c) AS temp_c,
    coalesce(c.precipitation_mm, f.precipitation_mm) AS precipitation_mm, coalesce(c.humidity, f.humidity) AS humidity,
    coalesce(c.crowding_index, f.crowding_index) AS crowding_index, c.is_weekend AS is_weekend, c.hour AS hour,
    c.day_of_week AS day_of_week, c.month AS month, c.peak_time AS peak_time, c.is_holiday AS is_holiday,
    CASE WHEN (c.delay_minutes IS NULL AND f.delay_minutes IS NOT NULL) OR (c.temp_c IS NULL AND f.temp_c IS NOT NULL)
        OR (c.precipitation_mm IS NULL AND f.precipitation_mm IS NOT NULL) OR (c.humidity IS NULL AND f.humidity IS NOT NULL)
        OR (c.crowding_index IS NULL AND f.crowding_index IS NOT NULL) THEN 'filled' ELSE 'panel' END AS source
FROM j
UNION ALL
SELECT f.*, 'feed' FROM f
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.line = f.line AND time_bucket(INTERVAL 15 minutes, c.timestamp) = f.timestamp)
"""

FEED_HEALTH_SQL = f"""
WITH r AS (
    SELECT 'status' AS source, feed_id, poll_id AS id, polled_at, landed_at FROM status_feed
    UNION ALL SELECT 'crowding', feed_id, reading_id, polled_at, landed_at FROM crowding_feed
    UNION ALL SELECT 'weather', NULL, weather_id, polled_at, landed_at FROM weather_feed
),
u AS (
    SELECT 'status' AS source, poll_id AS id, snapshot_time FROM ({WORST_LINE_STATUS_SQL}) WHERE raw_status IS NOT NULL
    UNION ALL SELECT 'crowding', reading_id, snapshot_time FROM ({STATION_CROWDING_SQL}) WHERE crowding IS NOT NULL
    UNION ALL SELECT 'weather', weather_id, snapshot_time FROM ({WEATHER_READINGS_SQL})
),
f AS (
    SELECT s.source, feed_id FROM line_info, (VALUES ('status'), ('crowding')) s(source) UNION SELECT source, feed_id FROM r UNION SELECT 'weather', NULL
),
d AS (SELECT CAST(unnest(range(min(CAST(polled_at AS DATE)), max(CAST(polled_at AS DATE)) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date FROM r)
SELECT f.source, f.feed_id, d.date, count(DISTINCT r.id) AS n_readings, count(r.id) - count(DISTINCT r.id) AS n_copies, count(DISTINCT u.id) AS n_usable,
    96 - count(DISTINCT u.snapshot_time) AS missing_snapshots, max(epoch_us(r.landed_at) - epoch_us(r.polled_at)) / 60e6 AS max_lag_minutes
FROM f CROSS JOIN d
LEFT JOIN r ON r.source = f.source AND r.feed_id IS NOT DISTINCT FROM f.feed_id AND CAST(r.polled_at AS DATE) = d.date
LEFT JOIN u ON u.source = r.source AND u.id = r.id
GROUP BY f.source, f.feed_id, d.date
"""

INTERCHANGE_CROWDING_SQL = f"""
WITH c AS ({CLEAN_OBSERVATIONS_SQL}),
s AS (SELECT DISTINCT line, unnest(stations) AS station_id FROM line_stations),
i AS (SELECT a.line, a.station_id FROM s a WHERE EXISTS (SELECT 1 FROM s b WHERE b.station_id = a.station_id AND b.line <> a.line)),
v AS (SELECT station_id, snapshot_time, avg(crowding) AS crowding FROM ({STATION_CROWDING_SQL}) WHERE crowding IS NOT NULL GROUP BY station_id, snapshot_time)
SELECT c.timestamp, c.line, count(v.crowding) AS n_interchanges, avg(v.crowding) AS mean_crowding, max(v.crowding) AS max_crowding
FROM c LEFT JOIN i ON i.line = c.line
LEFT JOIN v ON v.station_id = i.station_id AND v.snapshot_time = time_bucket(INTERVAL 15 minutes, c.timestamp) - INTERVAL 15 minutes
GROUP BY c.timestamp, c.line
"""

INGEST_SQL = {
    "worst_line_status": WORST_LINE_STATUS_SQL,
    "station_crowding": STATION_CROWDING_SQL,
    "weather_readings": WEATHER_READINGS_SQL,
    "line_crowding": LINE_CROWDING_SQL,
    "delay_estimate_from_status": DELAY_ESTIMATE_FROM_STATUS_SQL,
    "collect_snapshots": COLLECT_SNAPSHOTS_SQL,
    "repair_panel": REPAIR_PANEL_SQL,
    "feed_health": FEED_HEALTH_SQL,
    "interchange_crowding": INTERCHANGE_CROWDING_SQL,
}
