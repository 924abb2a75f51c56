"""Jobs over the collected panel: load, validate, audit and build features.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame; jobs that store tables write under the session's shared
folder (``spark.checkpoint.dir``) unless given an output folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import features as feat
from headway.operators import quality
from headway.plans.series import with_positions
from headway.session import new_output_dir
from headway.sources.tables import PANEL_NAMES, Tables, append_csv_panel, read_csv_panel


def _clean(spark: SparkSession, data_dir: str, series_layout: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.clean_observations(t.observations, t.line_info, series_layout)


def _positioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.positioned(_clean(spark, data_dir, series_layout=True))


def _positioned_with_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_positions(_clean(spark, data_dir), with_length=True)


def clean_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load job: validate the raw panel, quarantine bad rows with their reason,
    keep one row per (timestamp, line), store the validated panel, the
    quarantine and the per-rule counts, and return the stored validated panel.

    Raises ``PanelValidationError`` when a required column is missing.
    """
    t = Tables(spark, data_dir)
    return _store_clean(t.observations, t.line_info, out_dir or new_output_dir(spark, "clean_observations"))


def _store_clean(observations: DataFrame, line_info: DataFrame, out: str) -> DataFrame:
    res = quality.clean_panel(observations, line_info)
    res.rule_counts.write.mode("overwrite").parquet(os.path.join(out, "rule_counts"))
    res.quarantine.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    res.panel.write.mode("overwrite").parquet(os.path.join(out, "panel"))
    return observations.sparkSession.read.parquet(os.path.join(out, "panel")).select(*PANEL_NAMES)


def reload_csv_panel(spark: SparkSession, data_dir: str, batches: int = 2, out_dir: str | None = None) -> DataFrame:
    """Exchange job: write the raw panel as CSV in appended batches, load it from
    there alone and validate it as ``clean_observations`` does."""
    out = out_dir or new_output_dir(spark, "csv_panel")
    t = Tables(spark, data_dir)
    batch = F.pmod(F.xxhash64("timestamp", "line"), F.lit(batches))
    for i in range(batches):
        append_csv_panel(t.observations.filter(batch == i), os.path.join(out, "csv"))
    return _store_clean(read_csv_panel(spark, os.path.join(out, "csv")), t.line_info, out)


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.validate_observations(t.observations, t.line_info)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_columns(Tables(spark, data_dir).observations)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(Tables(spark, data_dir).observations)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(Tables(spark, data_dir).observations)


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_distribution(Tables(spark, data_dir).observations)


def line_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.line_coverage(t.observations, t.line_info)


def observation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.observation_summary(_clean(spark, data_dir))


def collection_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.collection_progress(_clean(spark, data_dir))


def missing_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.missing_dimension_keys(t.observations, t.status_feed, t.line_info, t.line_stations)


def collection_gaps(spark: SparkSession, data_dir: str, expected_interval_minutes: float = 15.0) -> DataFrame:
    from headway.operators.gaps import collection_gaps as gaps

    return gaps(_positioned(spark, data_dir), expected_interval_minutes).drop("_gap_us")


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    from headway.operators.episodes import disruption_episodes as episodes

    return episodes(_clean(spark, data_dir))


def per_line_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's first 80% of rows by time are for training, the rest for testing."""
    from headway.operators.split import per_line_split as split

    return split(_positioned_with_length(spark, data_dir))


def longest_gaps(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    from headway.operators.gaps import longest_gaps as top

    return top(_positioned(spark, data_dir), k=k)


# ------------------------------------------------------------- features


def infer_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.cadence_table(_positioned(spark, data_dir))


def _history(spark: SparkSession, data_dir: str, builders, columns: list[str], network: bool = False) -> DataFrame:
    pos = _positioned(spark, data_dir)
    cad = feat.infer_cadence(pos)
    src = feat.network_stats(pos) if network else pos
    out = feat.windowed(src, [lambda w, b=b: b(w, cad) for b in builders], cad)
    return out.select("timestamp", "line", *columns)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, [feat.lag_columns], ["lag_delay_1", "lag_delay_3"])


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, [feat.rolling_mean_columns], ["rolling_mean_delay_3", "rolling_mean_delay_12"])


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, [feat.rolling_std_columns], ["rolling_std_delay_12"])


def disruption_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, [lambda w, c: feat.disruption_columns(w)], ["recent_disruption_rate"])


def weather_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, [feat.weather_delta_columns], feat.WEATHER_DELTA_COLUMNS)


def network_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, [lambda w, c: feat.lagged_network_columns(w)], ["network_avg_delay", "network_delay_volatility"], network=True)


def network_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(
        spark, data_dir, [lambda w, c: feat.lagged_network_columns(w)], ["lines_disrupted_ratio", "is_network_wide_disruption"], network=True
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).select("timestamp", "line", *[v.alias(k) for k, v in feat.interaction_columns().items()])


def time_of_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).select("timestamp", "line", *[v.alias(k) for k, v in feat.time_of_day_columns().items()])


def topology_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = feat.attach_line_features(_clean(spark, data_dir), t.line_info)
    return rows.select("timestamp", "line", *feat.TOPOLOGY_COLUMNS)


def frequency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = feat.attach_line_features(_clean(spark, data_dir), t.line_info)
    return rows.select("timestamp", "line", *feat.FREQUENCY_COLUMNS)


def status_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    from headway.functions.status import four_band, three_band

    d = F.col("delay_minutes")
    return _clean(spark, data_dir).select("timestamp", "line", d, three_band(d).alias("status3"), four_band(d).alias("status4"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from headway.operators.calendar import calendar_check

    t = Tables(spark, data_dir)
    return calendar_check(_clean(spark, data_dir), t.holidays)


def fill_missing_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    from headway.operators.ingest import fill_missing_crowding as fill

    t = Tables(spark, data_dir)
    return fill(_clean(spark, data_dir), t.line_info)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40-column feature table, computed (not stored)."""
    t = Tables(spark, data_dir)
    return feat.feature_table(_clean(spark, data_dir, series_layout=True), t.line_info)


def feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship job: validated panel to the 40-column past-only feature table.

    Stores the validated panel first and builds from the stored copy, so the
    cadence action and the feature pass do not both recompute the cleaning;
    then stores the feature table and returns it as read back.
    """
    out = out_dir or new_output_dir(spark, "feature_table")
    t = Tables(spark, data_dir)
    panel = clean_observations(spark, data_dir, os.path.join(out, "clean"))
    table = feat.feature_table(panel, t.line_info)
    path = os.path.join(out, "features")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.leakage_audit(build_feature_table(spark, data_dir))
