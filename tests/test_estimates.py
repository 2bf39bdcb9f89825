"""Approximate queries within their error bounds, and the completion model's held-out accuracy."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cohortstar import jobs
from cohortstar.plans import model
from cohortstar.sources import tables


def test_approx_unique_students_within_five_percent(spark, medium_dir):
    exact = {r.module: r.unique_students for r in jobs.unique_students_per_module(spark, medium_dir).collect()}
    approx = {r.module: r.approx_unique_students
              for r in jobs.approx_unique_students_per_module(spark, medium_dir).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_progress_quartiles_rank_error(spark, small_dir):
    flat = jobs.flat_subscriptions(spark, small_dir)
    values = {}
    for r in flat.select("Country", "SubscriptionProgress").collect():
        values.setdefault(r.Country, []).append(r.SubscriptionProgress)
    for r in jobs.approx_progress_quantiles_by_country(spark, small_dir).collect():
        xs = sorted(values[r.Country])
        n = len(xs)
        assert r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_completion_model_held_out_auc(spark, medium_dir):
    raw = tables.subscription_records(spark, medium_dir)
    scored = model.predict_completion(raw)
    labels = model.labelled_lines(raw).select("_row", "label")
    joined = scored.join(labels, "_row")
    assert joined.count() == scored.count() >= 2000
    assert joined.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(joined)
    assert auc >= 0.64
