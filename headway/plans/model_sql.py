"""Reference SQL (DuckDB dialect) for the split, fold, matrix and baseline jobs."""

from headway.operators.split import NUMERIC_FEATURES
from headway.plans.panel_sql import FEATURE_TABLE_SQL

SPLIT_ROWS = "WITH f AS (" + FEATURE_TABLE_SQL + """),
o AS (SELECT f.*, row_number() OVER (ORDER BY timestamp, line) - 1 AS row_index, count(*) OVER () AS n FROM f),
s AS (SELECT o.*, CASE WHEN row_index < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM o)
"""

CHRONOLOGICAL_SPLIT_SQL = SPLIT_ROWS + "SELECT timestamp, line, row_index, split FROM s"

EXPANDING_FOLDS_SQL = SPLIT_ROWS + """,
tr AS (SELECT * FROM s WHERE split = 'train'),
c AS (SELECT count(*) AS nt, count(*) // 6 AS t FROM tr),
folds AS (SELECT CAST(unnest(range(5)) AS INTEGER) AS fold)
SELECT fold, timestamp, line, CASE WHEN row_index >= nt - (5 - fold) * t THEN 'validate' ELSE 'train' END AS role
FROM tr, c, folds WHERE row_index < nt - (4 - fold) * t
"""

MODEL_MATRIX_SQL = "WITH f AS (" + FEATURE_TABLE_SQL + ")\nSELECT timestamp, coalesce(line, 'Unknown') AS line, delay_minutes AS target, " + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), 0.0) AS {c}" for c in NUMERIC_FEATURES
) + "\nFROM f WHERE delay_minutes IS NOT NULL"

LAST_VALUE_BASELINE_SQL = SPLIT_ROWS + """,
tr AS (SELECT * FROM s WHERE split = 'train' AND delay_minutes IS NOT NULL),
lv AS (SELECT line, arg_max(delay_minutes, timestamp) AS v FROM tr GROUP BY line),
m AS (SELECT avg(delay_minutes) AS mu FROM tr)
SELECT s.timestamp, s.line, s.delay_minutes AS actual, coalesce(lv.v, m.mu) AS prediction
FROM s LEFT JOIN lv ON lv.line = s.line CROSS JOIN m
WHERE s.split = 'test' AND s.delay_minutes IS NOT NULL
"""

MEAN_BASELINE_SQL = SPLIT_ROWS + """,
m AS (SELECT avg(delay_minutes) AS mu FROM s WHERE split = 'train')
SELECT s.timestamp, s.line, s.delay_minutes AS actual, m.mu AS prediction
FROM s CROSS JOIN m WHERE s.split = 'test' AND s.delay_minutes IS NOT NULL
"""

_SORTED = sorted(NUMERIC_FEATURES)
SCALE_AND_ENCODE_SQL = SPLIT_ROWS + """,
mm AS (SELECT timestamp, coalesce(line, 'Unknown') AS line, split, """ + ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0) AS {c}" for c in NUMERIC_FEATURES) + """
       FROM s WHERE delay_minutes IS NOT NULL),
st AS (SELECT """ + ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN max({c}) = min({c}) OR stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}" for c in _SORTED
) + """, list_sort(list(DISTINCT line)) AS lines FROM mm WHERE split = 'train')
SELECT timestamp, line, split,
    list_concat([""" + ", ".join(f"({c} - m_{c}) / s_{c}" for c in _SORTED) + """],
                list_transform(lines, lambda x: CASE WHEN x = line THEN 1.0 ELSE 0.0 END)) AS features
FROM mm, st
"""

FEATURE_DRIFT_SQL = SPLIT_ROWS + """,
mm AS (SELECT split, coalesce(line, 'Unknown') AS line, """ + ", ".join(f"round(coalesce(CAST({c} AS DOUBLE), 0.0), 6) AS {c}" for c in NUMERIC_FEATURES) + """
       FROM s WHERE delay_minutes IS NOT NULL),
u AS (UNPIVOT (SELECT * EXCLUDE (line) FROM mm) ON """ + ", ".join(NUMERIC_FEATURES) + """ INTO NAME feature VALUE v),
tr AS (SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS k, count(*) OVER (PARTITION BY feature) AS n FROM u WHERE split = 'train'),
cuts AS (SELECT feature, list(DISTINCT v) AS c FROM tr, range(1, 10) t(i) WHERE k = (i * n + 9) // 10 GROUP BY feature),
b AS (SELECT feature, CAST(len(list_filter(c, lambda x: x < v)) AS VARCHAR) AS bin, len(c) + 1 AS bins, split FROM u JOIN cuts USING (feature)
      UNION ALL SELECT 'line', line, (SELECT count(DISTINCT line) FROM mm), split FROM mm),
g AS (SELECT feature, bin, max(bins) AS bins,
          greatest(count(*) FILTER (WHERE split = 'train') / (SELECT count(*) FROM mm WHERE split = 'train'), 0.0001) AS p,
          greatest(count(*) FILTER (WHERE split = 'test') / (SELECT count(*) FROM mm WHERE split = 'test'), 0.0001) AS q
      FROM b GROUP BY feature, bin)
SELECT feature, CAST(max(bins) AS INTEGER) AS bins, sum((q - p) * ln(q / p)) AS psi FROM g GROUP BY feature
"""

MODEL_SQL = {
    "feature_drift": FEATURE_DRIFT_SQL,
    "chronological_split": CHRONOLOGICAL_SPLIT_SQL,
    "expanding_folds": EXPANDING_FOLDS_SQL,
    "model_matrix": MODEL_MATRIX_SQL,
    "last_value_baseline": LAST_VALUE_BASELINE_SQL,
    "mean_baseline": MEAN_BASELINE_SQL,
    "scale_and_encode": SCALE_AND_ENCODE_SQL,
}
