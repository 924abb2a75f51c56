"""Saving and loading trained models with their side tables.

A model folder holds the fitted model (boosted trees, coefficients or a
per-line value table), the feature lists, the residual quantiles and the
cadence as parquet and JSON, so a scoring job elsewhere loads it once and
scores exactly as the training job would.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators.boosting import BoostedTrees


@dataclass
class StoredModel:
    kind: str  # "last_value" (per-line values), "trees" (boosted) or "linear" (coefficients in extra)
    numeric_features: list[str]
    categorical_features: list[str]
    quantiles: DataFrame
    run_id: str | None = None
    periods_per_hour: float | None = None
    values: DataFrame | None = None
    fallback: float | None = None
    trees: BoostedTrees | None = None
    extra: dict = field(default_factory=dict)


def _write_json(spark: SparkSession, path: str, payload: dict) -> None:
    spark.createDataFrame([(json.dumps(payload),)], "meta string").coalesce(1).write.mode("overwrite").text(path)


def _read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


def save_model(m: StoredModel, path: str) -> str:
    spark = m.quantiles.sparkSession
    meta = {
        "kind": m.kind, "numeric_features": m.numeric_features, "categorical_features": m.categorical_features,
        "run_id": m.run_id, "periods_per_hour": m.periods_per_hour, "fallback": m.fallback, "extra": m.extra,
    }
    _write_json(spark, os.path.join(path, "meta"), meta)
    m.quantiles.write.mode("overwrite").parquet(os.path.join(path, "quantiles"))
    if m.kind == "last_value":
        m.values.write.mode("overwrite").parquet(os.path.join(path, "values"))
    elif m.kind == "trees":
        _write_json(spark, os.path.join(path, "trees"), m.trees.to_dict())
        m.trees.lines.write.mode("overwrite").parquet(os.path.join(path, "lines"))
    return path


def load_model(spark: SparkSession, path: str) -> StoredModel:
    meta = _read_json(spark, os.path.join(path, "meta"))
    m = StoredModel(
        kind=meta["kind"], numeric_features=meta["numeric_features"], categorical_features=meta["categorical_features"],
        quantiles=spark.read.parquet(os.path.join(path, "quantiles")), run_id=meta["run_id"],
        periods_per_hour=meta["periods_per_hour"], fallback=meta["fallback"], extra=meta.get("extra", {}),
    )
    if m.kind == "last_value":
        m.values = spark.read.parquet(os.path.join(path, "values"))
    elif m.kind == "trees":
        m.trees = BoostedTrees.from_dict(_read_json(spark, os.path.join(path, "trees")), spark.read.parquet(os.path.join(path, "lines")))
    return m


def promote(spark: SparkSession, models: str, name: str) -> None:
    """Make ``name`` the model of the folder ``models`` that scoring loads; earlier choices stay on record."""
    record = spark.createDataFrame([(dt.datetime.now(dt.timezone.utc).isoformat(), name)], "since string, model string")
    record.write.mode("append").parquet(os.path.join(models, "serving"))


def serving_model(spark: SparkSession, models: str) -> str:
    """The path of the model promoted last."""
    return os.path.join(models, spark.read.parquet(os.path.join(models, "serving")).agg(F.max_by("model", "since")).first()[0])
