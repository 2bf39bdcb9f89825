"""Dashboard metrics over the flat subscription report.

Every metric is a grouped aggregate of the flat report: row count, average
progress and completion rate (the mean of the 0/1 diploma flag). Metrics take the
report itself or its counted form (`subscriptions.counted_report`), in which a
``copies`` column says how many report rows a row stands for. Grouped aggregates
combine partially before the shuffle, so a group holding a large share of the rows
is reduced map-side like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortstar.functions import to_month_start, to_week_start


def rows(report: DataFrame) -> Column:
    """Number of report rows, 0 for none."""
    return F.coalesce(F.sum("copies"), F.lit(0)) if "copies" in report.columns else F.count(F.lit(1))


def mean(report: DataFrame, c: str) -> Column:
    """Mean of a column over the report rows that have it."""
    if "copies" not in report.columns:
        return F.avg(c)
    return F.sum(F.col(c) * F.col("copies")) / F.sum(F.when(F.col(c).isNotNull(), F.col("copies")))


def measures(report: DataFrame, with_completion: bool = True, count_name: str = "subscriptions") -> list[Column]:
    """Row count, mean progress and, optionally, completion rate."""
    cols = [rows(report).alias(count_name), mean(report, "SubscriptionProgress").alias("avg_progress")]
    if with_completion:
        cols.append(mean(report, "SubscriptionHasDiploma").alias("completion_rate"))
    return cols


def subscription_kpis(flat: DataFrame, with_completion: bool = False) -> DataFrame:
    """Headline cards: total subscriptions and average progress (and completion rate)."""
    return flat.agg(*measures(flat, with_completion, "total_subscriptions"))


def outcome() -> Column:
    return (F.when(F.col("SubscriptionHasDiploma") == 1, F.lit("success"))
            .when(F.col("SubscriptionHasDiploma") == 0, F.lit("churn")))


def diploma_completion(flat: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count and share of success (flag 1) versus churn (flag 0), overall or per group.

    The share divides by the group's total, computed by a window over the few
    aggregated rows, not over the input.
    """
    counts = flat.groupBy(*by, outcome().alias("outcome")).agg(rows(flat).alias("subscriptions"))
    total = F.sum("subscriptions").over(Window.partitionBy(*by) if by else Window.partitionBy())
    return counts.select(*by, "outcome", "subscriptions",
                         (F.col("subscriptions") / total).alias("share"))


def subscription_trend(flat: DataFrame, grain: str = "month", by: Sequence[str] = ()) -> DataFrame:
    """Subscriptions per start period (``'month'`` or ``'week'``, weeks from Monday)."""
    if grain == "month":
        period = to_month_start("SubscriptionStartDate").alias("start_month")
    elif grain == "week":
        period = to_week_start("SubscriptionStartDate").alias("week_start")
    else:
        raise ValueError(f"grain must be 'month' or 'week', not {grain!r}")
    return flat.groupBy(*by, period).agg(rows(flat).alias("subscriptions"))


def grouped_measures(flat: DataFrame, by: Sequence[str | Column],
                     with_completion: bool = True) -> DataFrame:
    """Measures per group; text compared exactly and null its own group."""
    return flat.groupBy(*by).agg(*measures(flat, with_completion))


def progress_by_country(flat: DataFrame) -> DataFrame:
    """Subscriptions and average progress per country."""
    return grouped_measures(flat, ["Country"], with_completion=False)


def gender_analysis(flat: DataFrame) -> DataFrame:
    return grouped_measures(flat, ["StudentGender"])


def cohort_analysis(flat: DataFrame) -> DataFrame:
    """Measures per start cohort (year and month of start)."""
    return grouped_measures(flat, ["StartYear", "StartMonth"])


def age_band(birth: str = "StudentBirthDate", start: str = "SubscriptionStartDate",
             width: int = 10) -> Column:
    """Ten-year band of whole years of age at start (a year counts from its anniversary)."""
    age = F.timestamp_diff("YEAR", F.col(birth), F.col(start))
    return (F.floor(age / F.lit(width)) * F.lit(width)).cast("int")


def demographic_breakdown(flat: DataFrame, by: str) -> DataFrame:
    """Measures by ``'industry'``, ``'experience'`` or ``'age_band'``."""
    if by == "industry":
        return grouped_measures(flat, ["Industry"])
    if by == "experience":
        return grouped_measures(flat, ["professionalExperience"])
    if by == "age_band":
        return grouped_measures(flat, [age_band().alias("age_band")])
    raise ValueError(f"unknown breakdown {by!r}")


def filter_condition(countries: Sequence[str] | None = None, industries: Sequence[str] | None = None,
                     has_diploma: int | None = None, start: date | None = None, end: date | None = None) -> Column:
    """Dashboard filters, ANDed; the start-date range covers whole days, both ends included."""
    cond = F.lit(True)
    if countries is not None:
        cond = cond & F.col("Country").isin(list(countries))
    if industries is not None:
        cond = cond & F.col("Industry").isin(list(industries))
    if has_diploma is not None:
        cond = cond & (F.col("SubscriptionHasDiploma") == F.lit(has_diploma))
    day = F.to_date("SubscriptionStartDate")
    if start is not None:
        cond = cond & (day >= F.lit(start))
    if end is not None:
        cond = cond & (day <= F.lit(end))
    return cond


def filter_subscriptions(flat: DataFrame, **filters) -> DataFrame:
    """Report rows that pass the `filter_condition`."""
    return flat.where(filter_condition(**filters))


def filtered_kpis(flat: DataFrame, **filters) -> DataFrame:
    """Subscriptions, average progress and completion rate under the dashboard filters."""
    return filter_subscriptions(flat, **filters).agg(*measures(flat))


def instructor_completion(flat_with_instructor: DataFrame) -> DataFrame:
    """Measures per instructor key (null its own group) with the instructor's name and email."""
    return (flat_with_instructor.groupBy("InstructorID")
            .agg(F.first("InstructorFullName", ignorenulls=True).alias("InstructorFullName"),
                 F.first("InstructorEmail", ignorenulls=True).alias("InstructorEmail"),
                 *measures(flat_with_instructor)))


def progress_quantiles(flat: DataFrame, by: Sequence[str] = ("Country",),
                       quantiles: Sequence[float] = (0.25, 0.5, 0.75),
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate progress quantiles per group (rank error at most ``n / accuracy``).

    Each group keeps a bounded quantile summary instead of all its values.
    """
    q = F.percentile_approx("SubscriptionProgress", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (flat.groupBy(*by).agg(q.alias("_q"))
            .select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


# Dashboard filters: two countries, three industries, with a diploma, started in 2023.
DASHBOARD_FILTERS = {
    "countries": ("Tunisia", "Morocco"),
    "industries": ("Software", "Finance", "Student"),
    "has_diploma": 1,
    "start": date(2023, 1, 1),
    "end": date(2023, 12, 31),
}


# Descriptive report columns that the dashboard tables group or filter by.
DASHBOARD_COLUMNS = ("TrackName", "Country", "StudentGender", "Industry", "professionalExperience", "StudentBirthDate")


def dashboard_tables(flat: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard table, by name, computed from one report."""
    return {
        "subscription_kpis": subscription_kpis(flat),
        "diploma_completion": diploma_completion(flat),
        "diploma_completion_by_track": diploma_completion(flat, ["TrackName"]),
        "subscription_trend_monthly": subscription_trend(flat, "month"),
        "subscription_trend_weekly": subscription_trend(flat, "week"),
        "progress_by_country": progress_by_country(flat),
        "gender_analysis": gender_analysis(flat),
        "cohort_analysis": cohort_analysis(flat),
        "filtered_kpis": filtered_kpis(flat, **DASHBOARD_FILTERS),
        "demographics_by_industry": demographic_breakdown(flat, "industry"),
        "demographics_by_experience": demographic_breakdown(flat, "experience"),
        "demographics_by_age_band": demographic_breakdown(flat, "age_band"),
    }


def active_subscriptions(clean: DataFrame) -> DataFrame:
    """Subscriptions running in each calendar month, from the month they start to the month they end.

    Each cleaned line counts once; one that ends in an earlier month than it
    starts runs in none. Lines are counted per pair of months before the months
    in between are listed.
    """
    first, last = (F.trunc(F.to_date(c), "month").alias(name)
                   for c, name in (("SubscriptionStartDate", "first"), ("SubscriptionEndDate", "last")))
    spans = clean.select(first, last).where("first <= last").groupBy("first", "last").count()
    months = spans.select("count", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    return months.groupBy("month").agg(F.sum("count").alias("active_subscriptions"))


def returns_after_churn(clean: DataFrame) -> DataFrame:
    """Per track: subscriptions without a diploma, and how many of them their student followed up.

    A later subscription has the same student text and a strictly later start, in
    any track. Its existence depends only on the student's last start, and on the
    last start that earned a diploma, so one row per student is joined back.
    Lines without a student or start have no follow-up and are none.
    """
    start = F.col("SubscriptionStartDate")
    last = clean.where("Student is not null").groupBy("Student").agg(
        F.max(start).alias("last"), F.max(F.when(F.col("SubscriptionHasDiploma") == 1, start)).alias("last_earned"))
    churned = (clean.where("SubscriptionHasDiploma = 0").groupBy("TrackName", "Student", "SubscriptionStartDate")
               .agg(F.count(F.lit(1)).alias("n")))

    def followed(by: str) -> Column:
        return F.sum(F.when(F.col(by) > start, F.col("n")).otherwise(0))

    return churned.join(last, "Student", "left").groupBy("TrackName").agg(
        F.sum("n").alias("churned"), followed("last").alias("returned"), followed("last_earned").alias("later_diploma"))
