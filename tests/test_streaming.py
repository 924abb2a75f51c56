"""Streams over landed files: equal to the batch jobs, also when stopped and started again."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from headway.plans import scoring_jobs
from headway.session import new_output_dir
from headway.sources import model_store
from headway.sources.tables import Tables
from headway.streaming import progress, scoring
from tests.compare import assert_same_rows


def test_requests_are_scored_once_over_a_restart(spark, sf0001):
    """Half of the requests land before the restart, the rest after it; a third start finds nothing new."""
    t = Tables(spark, sf0001)
    root = new_output_dir(spark, "scoring")
    landing, out, checkpoint = (os.path.join(root, d) for d in ("landing", "out", "checkpoint"))
    model = model_store.load_model(spark, scoring_jobs.train_scoring_model(spark, sf0001, os.path.join(root, "model")))
    late = F.coalesce(F.col("request_id") % 2 == 1, F.lit(False))
    scored = []
    for part in (t.requests.filter(~late), t.requests.filter(late), None):
        if part is not None:
            part.repartition(2).write.mode("append").parquet(landing)
        scoring.start_scoring(spark, landing, t.line_info, model, out, checkpoint, files_per_trigger=1).awaitTermination()
        scored.append(scoring.read_scores(spark, out).count())
    assert 0 < scored[0] < scored[1] == scored[2]
    assert scored[2] + scoring.read_failures(spark, out).count() == t.requests.count()
    want = scoring_jobs.score_requests(spark, sf0001).select(*scoring.SCORE_COLUMNS)
    assert_same_rows(scoring.read_scores(spark, out).drop("run_id"), want.drop("run_id").toPandas())


def test_progress_goes_on_after_a_restart(spark, sf0001):
    rows = Tables(spark, sf0001).observations
    root = new_output_dir(spark, "progress")
    landing, state, checkpoint = (os.path.join(root, d) for d in ("landing", "state", "checkpoint"))
    for part in rows.randomSplit([0.5, 0.5], seed=1):
        part.repartition(2).write.mode("append").parquet(landing)
        progress.start_progress(spark, landing, state, checkpoint, files_per_trigger=1).awaitTermination()
    want = progress.with_rate(progress.progress_aggregate(rows))
    assert_same_rows(spark.read.parquet(state), want.toPandas())
