"""Properties of the star and plan checks: no Python UDF, no unpartitioned window over lines."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from cohortstar import jobs
from cohortstar.operators.imputation import impute_median, impute_mode
from cohortstar.plans import subscriptions as subs
from cohortstar.sources import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_full_match_star_flattens_back_to_the_cleaned_lines(spark, small_dir):
    clean = subs.clean_subscriptions(tables.subscription_records(spark, small_dir))
    star = subs.build_star(clean, key_match="full")
    flat = subs.flatten_star(star, with_instructor=True)
    cols = [c for c in clean.columns if c != "_row"]
    back = flat.select(*cols)
    assert back.count() == clean.count()
    assert back.exceptAll(clean.select(*cols)).count() == 0
    assert clean.select(*cols).exceptAll(back).count() == 0


def test_imputing_twice_changes_nothing(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, "b"), (4.0, None), (2.0, "b")], "x double, g string")
    once = impute_mode(impute_median(df, ["x"]), ["g"])
    twice = impute_mode(impute_median(once, ["x"]), ["g"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(map(tuple, once.collect())) == [(1.0, "a"), (2.0, "b"), (2.0, "b"), (4.0, "b")]


@pytest.mark.parametrize("name", ["fact_subscription", "flat_subscriptions", "subscription_kpis",
                                  "edges_attended", "students_without_attendance", "teaching_summary",
                                  "unique_students_per_module", "clean_subscriptions"])
def test_plans_stay_in_the_jvm(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    df.collect()  # the adaptive plan is final once the DataFrame itself has run
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "[codegen id" in plan


def test_keys_need_no_window_over_the_rows(spark, small_dir):
    assert "row_number()" not in _plan(jobs.fact_subscription(spark, small_dir))


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.monthly_active_learners(spark, small_dir))
    assert "PushedFilters: [IsNotNull(recorded_at)]" in plan
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert "ReadSchema: struct<student_id:bigint>" in scans
    df = jobs.progress_by_country(spark, small_dir)
    assert df.where(F.col("Country").isNull()).count() <= 1
