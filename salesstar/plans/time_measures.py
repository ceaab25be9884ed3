"""Time-intelligence measures at any grouping and selection of days.

Measures: ``sales_py`` (the cell's days moved back one year), ``yoy_growth_pct``,
``sales_pm`` (the whole calendar month before the cell's first day),
``mom_growth_pct``, ``sales_ytd`` and ``sales_qtd`` (from the start of the
year / quarter through the cell's last day) and ``sales_running_total``
(all history through the cell's last day).

Date filters choose the days of each cell but never hide the days a
comparison looks back to, as with a report's marked date table.  Sales are
summed per (keys, day) first.  Each output period then lists the days of its
comparisons, at most two years of them, so the list grows with the calendar
alone and is joined by broadcast.  Running totals are cumulated over the
periods' last days.

29 February counts in a prior year when the days around it do, or when the
whole of February is compared.  Growth treats a missing current total as 0
and is 0 when the base is missing or 0 (a period with only prior sales reads
-100); it compares the sales that have a calendar day.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.functions import pct_change
from salesstar.operators.dimensions import with_date
from salesstar.star import Star

GROWTH = {"yoy_growth_pct": "sales_py", "mom_growth_pct": "sales_pm"}
TIME_MEASURES = ("sales_py", "yoy_growth_pct", "sales_pm", "mom_growth_pct", "sales_ytd", "sales_qtd",
                 "sales_running_total")
PERIOD_ATTRS = ("year", "quarter", "month")
# Sums over days that a period lists; the running total is cumulated instead.
LISTED = ("_now", "sales_py", "sales_pm", "sales_ytd", "sales_qtd")


def _days_a_year_before(selected: DataFrame, period) -> DataFrame:
    """The selected days of each period, one year earlier."""
    day = F.col("full_date")
    followed = F.lead(day).over(Window.orderBy(day)) == F.date_add(day, 1)
    whole_month = F.count(day).over(Window.partitionBy(F.trunc(day, "month"))) == F.day(F.last_day(day))
    before = F.add_months(day, -12)
    last = F.when((day == F.last_day(day)) & (followed | whole_month), F.last_day(before)).otherwise(before)
    marked = selected.select(*period, before.alias("_from"), last.alias("_to"))
    return marked.select(*period, F.lit("sales_py").alias("part"), F.explode(F.sequence("_from", "_to")).alias("day"))


def _listed_days(selected: DataFrame, cells: DataFrame, period) -> DataFrame:
    """One row per output period and day: the ``parts`` whose sums take that day."""
    month = F.trunc("first_day", "month")
    spans = {"sales_pm": (F.add_months(month, -1), F.date_sub(month, 1)),
             "sales_ytd": (F.trunc("last_day", "year"), F.col("last_day")),
             "sales_qtd": (F.trunc("last_day", "quarter"), F.col("last_day"))}
    days = selected.select(*period, F.lit("_now").alias("part"), F.col("full_date").alias("day"))
    days = days.union(_days_a_year_before(selected, period))
    for part, (first, last) in spans.items():
        days = days.union(cells.select(*period, F.lit(part), F.explode(F.sequence(first, last))))
    return days.groupBy(*period, "day").agg(F.collect_set("part").alias("parts"))


def _running_totals(daily: DataFrame, date: DataFrame, cells: DataFrame, keys, period) -> DataFrame:
    """Per keys and output period: all sales through the period's last day."""
    # Every calendar day belongs to the first period ending on or after it.
    numbered = cells.select(*period, "last_day", F.row_number().over(Window.orderBy("last_day")).alias("n"))
    ends = numbered.select("last_day", "n")
    onward = Window.orderBy("full_date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    slots = (date.select("full_date").distinct().join(ends, F.col("full_date") == F.col("last_day"), "left")
             .select(F.col("full_date").alias("_day"), F.first("n", ignorenulls=True).over(onward).alias("n"),
                     F.max("n").over(Window.partitionBy()).alias("n_periods"))
             .where(F.col("n").isNotNull()))
    sums = (daily.join(F.broadcast(slots), F.col("full_date") == F.col("_day"))
            .groupBy(*keys, "n", "n_periods").agg(F.sum("_sales").alias("_sales")))
    in_order = Window.partitionBy(*keys).orderBy("n")
    held = sums.select(*keys, F.sum("_sales").over(in_order).alias("sales_running_total"), "n",
                       F.coalesce(F.lead("n").over(in_order) - 1, "n_periods").alias("until"))
    # A total holds until the next period with rows.
    held = held.select(*keys, "sales_running_total", F.explode(F.sequence("n", "until")).alias("n"))
    return held.join(F.broadcast(numbered.drop("last_day")), "n").select(*keys, *period, "sales_running_total")


def time_measures(star: Star, measures, by=(), filters: dict | None = None, date_role: str = "order") -> DataFrame:
    """The time ``measures`` per ``by`` under ``filters``.

    ``by`` may hold ``year``, ``quarter`` and ``month`` (``month`` or
    ``quarter`` only together with ``year``) and any non-date attributes.
    Groups without any sales to compare are left out; without ``by`` there
    is always one row.
    """
    from salesstar.plans.measures import DATE_ATTRS, attach_attributes, chosen_values, select_fact
    by = list(by)
    period = [b for b in PERIOD_ATTRS if b in by]
    other_dates = [b for b in by if b in DATE_ATTRS and b not in PERIOD_ATTRS]
    if other_dates or (period and "year" not in period):
        raise ValueError("time measures group by year, quarter and month only (with year)")
    keys = [b for b in by if b not in PERIOD_ATTRS]

    fact = attach_attributes(star, select_fact(star, {k: v for k, v in (filters or {}).items() if k not in DATE_ATTRS}),
                             keys)
    date_key = "order_date_key" if date_role == "order" else "ship_date_key"
    daily = (with_date(star, fact, ("full_date",), key=date_key)
             .groupBy(*keys, "full_date").agg(F.sum("sales_amount").alias("_sales")))

    selected = star.date
    for attr, values in (filters or {}).items():
        if attr in DATE_ATTRS and values:
            selected = selected.where(chosen_values(F.col(attr), values))
    selected = selected.select(*period, "full_date").distinct()
    cells = selected.groupBy(*period).agg(F.min("full_date").alias("first_day"), F.max("full_date").alias("last_day"))
    cells = cells.where(F.col("last_day").isNotNull())

    listed = daily.join(F.broadcast(_listed_days(selected, cells, period)), F.col("full_date") == F.col("day"))
    found = listed.groupBy(*by).agg(*[
        F.sum(F.when(F.array_contains("parts", part), F.col("_sales"))).cast("decimal(22,2)").alias(part)
        for part in LISTED])
    if "sales_running_total" in measures:
        running = _running_totals(daily, star.date, cells, keys, period)
        found = (found.unionByName(running, allowMissingColumns=True).groupBy(*by)
                 .agg(*[F.max(c).cast("decimal(22,2)").alias(c) for c in (*LISTED, "sales_running_total")]))
    for growth, base in GROWTH.items():
        found = found.withColumn(growth, pct_change(F.col("_now"), F.col(base), places=None,
                                                    null_current_as_zero=True, on_zero=0.0))
    if by:
        # Growth is never null, so what it compares decides whether a row has a value.
        compared = {c for m in measures for c in (("_now", GROWTH[m]) if m in GROWTH else (m,))}
        found = found.where(reduce(or_, [F.col(c).isNotNull() for c in sorted(compared)]))
    return found.select(*by, *measures)
