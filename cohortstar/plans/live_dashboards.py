"""Dashboard tables that stay current as subscription exports are appended.

A dashboard row is made of sums over report rows, so an append only has to add what
its lines contribute and to correct what it changes in earlier lines. Those change in
three ways: new lines shift the values that fill gaps, add offering rows to a cohort code,
or add student rows to a name. The stored state therefore keeps

* the lines, offering tuples and student tuples as exported, gaps unfilled, equal ones counted;
* how often each value occurs in the columns whose gaps are filled;
* the sums behind every dashboard row, as corrections that add up.

After an append, only lines whose code, name or start date is affected are
counted anew: once with a minus sign as they were, once as they are now.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortstar.functions import to_month_start, to_week_start
from cohortstar.operators.imputation import fill_nulls
from cohortstar.plans.metrics import DASHBOARD_COLUMNS, DASHBOARD_FILTERS, age_band, filter_condition, outcome
from cohortstar.plans.subscriptions import (
    FILL_TARGETS,
    INSTRUCTOR_ATTRS,
    MEASURED,
    OFFERING_ATTRS,
    STUDENT_ATTRS,
    matched_report,
    offering_copies,
    parse_subscriptions,
    student_copies,
)
from cohortstar.session import materialize
from cohortstar.sources.store import TableSet

# What each dashboard table is grouped by.
GROUPS = {
    "subscription_kpis": [],
    "diploma_completion": ["outcome"],
    "diploma_completion_by_track": ["TrackName", "outcome"],
    "subscription_trend_monthly": ["start_month"],
    "subscription_trend_weekly": ["week_start"],
    "progress_by_country": ["Country"],
    "gender_analysis": ["StudentGender"],
    "cohort_analysis": ["StartYear", "StartMonth"],
    "filtered_kpis": ["selected"],
    "demographics_by_industry": ["Industry"],
    "demographics_by_experience": ["professionalExperience"],
    "demographics_by_age_band": ["age_band"],
}
KEYS = sorted({key for keys in GROUPS.values() for key in keys})
SUMS = ("rows", "progress", "with_progress", "diplomas", "with_diploma")
# Columns whose gaps are filled and that a dashboard shows; True for a median, False for the most frequent value.
FILLED = {"gender": False, "industry": False, "experience": True, "birth_date": True, "start_date": True}


def report_sums(report: DataFrame) -> DataFrame:
    """The sums behind all dashboard rows in one pass: ``place, *KEYS, *SUMS``; ``copies`` may be negative.

    ``place`` is the table's position in GROUPS; keys that a table does not use are null.
    """
    keyed = report.select(
        outcome().alias("outcome"), "TrackName", to_month_start("SubscriptionStartDate").alias("start_month"),
        to_week_start("SubscriptionStartDate").alias("week_start"), "Country", "StudentGender", "StartYear", "StartMonth",
        F.coalesce(filter_condition(**DASHBOARD_FILTERS), F.lit(False)).alias("selected"), "Industry", "professionalExperience",
        age_band().alias("age_band"), "SubscriptionProgress", "SubscriptionHasDiploma", "copies")

    def total(c: str) -> list[Column]:
        has = F.when(F.col(c).isNotNull(), F.col("copies")).otherwise(0)
        return [F.sum(F.coalesce(F.col(c) * F.col("copies"), F.lit(0.0))), F.sum(has)]

    sums = [F.sum("copies"), *total("SubscriptionProgress"), *total("SubscriptionHasDiploma")]
    flags = [F.grouping(k).alias(f"_{k}") for k in KEYS]
    grouped = keyed.groupingSets([[F.col(k) for k in keys] for keys in GROUPS.values()], *KEYS).agg(
        *flags, *(x.alias(name) for x, name in zip(sums, SUMS, strict=True)))
    # Grouping flags, 1 for keys left out, tell the tables apart.
    place = F.coalesce(*(F.when(F.concat(*(F.col(f"_{k}") for k in KEYS)) == "".join("01"[k not in keys] for k in KEYS), i)
                         for i, keys in enumerate(GROUPS.values())))
    return grouped.select(place.alias("place"), *KEYS, *SUMS).where(F.col("rows").isNotNull())


def tables_from_sums(sums: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard table, by name, from all stored corrections to its sums."""
    every = materialize(sums.groupBy("place", *KEYS).agg(*(F.sum(c).alias(c) for c in SUMS)).where("rows != 0"), "sums")
    progress, completion = ((F.col(a) / F.nullif(b, F.lit(0))).alias(name) for a, b, name in
                            (("progress", F.col("with_progress"), "avg_progress"), ("diplomas", F.col("with_diploma"), "completion_rate")))
    out = {}
    for place, (name, keys) in enumerate(GROUPS.items()):
        own, count = every.where(F.col("place") == place), F.col("rows").alias("subscriptions")
        if name in ("subscription_kpis", "filtered_kpis"):
            # One row also for an empty report.
            own = (own.where("selected") if keys else own).agg(*(F.sum(c).alias(c) for c in SUMS))
            total = F.coalesce("rows", F.lit(0))
            out[name] = own.select(total.alias("subscriptions"), progress, completion) if keys else own.select(total.alias("total_subscriptions"), progress)
        elif "outcome" in keys:
            share = F.col("rows") / F.sum("rows").over(Window.partitionBy(*keys[:-1]))
            out[name] = own.select(*keys, count, share.alias("share"))
        elif name.startswith("subscription_trend"):
            out[name] = own.select(*keys, count)
        else:
            out[name] = own.select(*keys, count, progress, *([] if name == "progress_by_country" else [completion]))
    return out


def value_counts(parsed: DataFrame) -> DataFrame:
    """How often each value occurs in the columns with gaps to fill: ``name, text, number, n``; instants in microseconds."""
    def value(name: str) -> Column:
        c = F.col(FILL_TARGETS[name])
        number = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c) if name.endswith("date") else c
        text, number = (F.lit(None), number) if FILLED[name] else (c, F.lit(None))
        return F.struct(F.lit(name).alias("name"), text.cast("string").alias("text"), number.cast("double").alias("number"))

    one = parsed.select(F.explode(F.array(*map(value, FILLED))).alias("v")).select("v.*")
    return one.where("text is not null or number is not null").groupBy("name", "text", "number").agg(F.count(F.lit(1)).alias("n"))


def fills_from_counts(counts: DataFrame) -> dict[str, object]:
    """The fill value of each column in FILLED, as cleaning all lines at once would choose it."""
    merged = counts.groupBy("name", "text", "number").agg(F.sum("n").alias("n"))
    # The most frequent text, the lowest of equals; the middle number.
    rows = merged.groupBy("name").agg(F.max("n").alias("n"), F.percentile("number", 0.5, F.col("n")).alias("middle")).join(
        merged.where("text is not null").groupBy("name", "n").agg(F.min("text").alias("text")), ["name", "n"], "left").select(
        "name", "text", "middle", F.timestamp_add("MICROSECOND", F.round("middle").cast("bigint"),
                                                  F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("instant")).collect()
    found = {r.name: r.instant if r.name.endswith("date") else r.middle if FILLED[r.name] else r.text for r in rows}
    return {FILL_TARGETS[name]: found.get(name) for name in FILLED}


def _filled(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    return fill_nulls(df, {c: v for c, v in fills.items() if c in df.columns})


def _changed(before: DataFrame, after: DataFrame, count: str) -> DataFrame:
    """Values of the first column whose counted rows differ between the two tables."""
    key, *others = before.columns[:-1]
    signed = after.unionByName(before.withColumn(count, -F.col(count)))
    return signed.groupBy(key, *others).agg(F.sum(count).alias("n")).where("n != 0").select(F.col(key).alias("_key")).distinct()


class LiveDashboards:
    """Twelve dashboard tables under ``root``, equal after every append to a full refresh from all lines so far."""

    STATE = ("lines", "offerings", "students", "counts", "sums")

    def __init__(self, spark: SparkSession, root: str):
        self.state = TableSet(spark, f"{root.rstrip('/')}/state")
        self.dashboards = TableSet(spark, f"{root.rstrip('/')}/dashboards")

    def read(self, name: str) -> DataFrame:
        """A dashboard table as it stands now; later appends do not change what is returned."""
        return self.dashboards.read(name)

    def append(self, raw: DataFrame) -> None:
        """Add an export's lines, then bring every table up to date; no lines change nothing.

        The state is committed as one version, and the tables follow from it alone. If a run stops
        between the two, `refresh` or the next append with lines completes them.
        """
        parsed = materialize(parse_subscriptions(raw), "parsed")
        stored = bool(self.state.versions_in_force())
        if stored and parsed.isEmpty():
            return
        new = {"lines": parsed.groupBy("GroupName", "Student", *MEASURED).agg(F.count(F.lit(1)).alias("_n")),
               "offerings": parsed.select(*OFFERING_ATTRS, *INSTRUCTOR_ATTRS).distinct(),
               "students": parsed.select(*STUDENT_ATTRS).distinct(), "counts": value_counts(parsed)}
        new = {name: materialize(df, name) for name, df in new.items()}
        old = {name: self.state.read(name) if stored else new[name].limit(0) for name in new}
        change = self._contributions(old, new)
        write = self.state.append if stored else self.state.replace
        write({**new, "sums": report_sums(change)})
        self.refresh()

    def refresh(self) -> None:
        """Write all dashboard tables from the stored sums, replacing the earlier ones."""
        self.dashboards.replace(tables_from_sums(self.state.read("sums")))

    def _contributions(self, old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
        """Signed report rows: what new lines add, and earlier lines that changed, before and after."""
        now = {name: old[name].unionByName(new[name]) for name in new}
        sides = []
        for tables in (old, now):
            fills = fills_from_counts(tables["counts"])
            codes = offering_copies(tables["offerings"], _of(OFFERING_ATTRS))
            names = student_copies(_filled(tables["students"], fills), _of(STUDENT_ATTRS))
            sides.append((fills, materialize(codes, "codes"), materialize(names, "names")))
        (fills, codes, names), (fills_now, codes_now, names_now) = sides
        touched = F.col("SubscriptionStartDate").isNull() & F.lit(fills["SubscriptionStartDate"] != fills_now["SubscriptionStartDate"])
        marked = old["lines"]
        for column, changed in (("GroupName", _changed(codes, codes_now, "_o")), ("Student", _changed(names, names_now, "_s"))):
            mark = changed.select("_key", F.lit(True).alias(f"_{column}"))
            marked = marked.join(mark, marked[column].eqNullSafe(mark["_key"]), "left").drop("_key")
            touched = touched | F.col(f"_{column}").isNotNull()
        again = materialize(marked.where(touched).select(new["lines"].columns), "changed_lines")
        before = matched_report(_filled(again, fills), codes, names, DASHBOARD_COLUMNS)
        after = matched_report(_filled(again.unionByName(new["lines"]), fills_now), codes_now, names_now, DASHBOARD_COLUMNS)
        return after.unionByName(before.withColumn("copies", -F.col("copies")))


def _of(attributes: Sequence[str]) -> list[str]:
    return [c for c in DASHBOARD_COLUMNS if c in attributes]
