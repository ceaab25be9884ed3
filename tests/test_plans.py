"""Physical plan checks: built-in expressions only, pruned scans, broadcast
calendar, single fact scans, partition pruning on stored stars."""

import pytest

from salesstar import jobs
from salesstar.operators import aggregates
from salesstar.plans import measures, publish, quality
from salesstar.sources.store import read_stored_star, write_star
from salesstar.star import read_star
from tests.conftest import data_dir
from tests.fixtures import seven_order_star

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark):
    return read_star(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("name", ["monthly_trend", "segment_rollup", "region_vs_average", "top_products",
                                  "data_quality_checks", "executive_summary", "customer_concentration",
                                  "running_total_by_category_month", "feed_schema_rejects", "evaluate_measures"])
def test_no_python_evaluation(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    assert not any(node in plan(df) for node in PYTHON_NODES)


def test_anomaly_counts_scan_fact_once(star):
    p = plan(quality.fact_anomaly_counts(star))
    assert p.count("fact_sales.parquet") == 1


def test_year_selection_prunes_partitions(spark, scratch):
    write_star(read_star(spark, data_dir("sf0.001")), scratch)
    stored = read_stored_star(spark, scratch)
    df = publish.filtered_fact_slice(stored, years=(2025,), regions=(), segments=())
    p = plan(df)
    assert "PartitionFilters: [isnotnull(order_year" in p and "order_year#" in p
    direct = measures.select_fact(read_star(spark, data_dir("sf0.001")), {"year": [2025]})
    assert df.exceptAll(direct.select(*publish.FACT_COLUMNS)).count() == 0
    assert df.count() == direct.count() > 0


def test_year_selection_reaches_the_scan(star):
    from salesstar.plans import reports
    for df in (publish.filtered_fact_slice(star, years=(2025,), regions=(), segments=()),
               reports.executive_kpis(star, 2025)):
        scans = [line for line in plan(df).splitlines() if "fact_sales" in line and "PushedFilters" in line]
        assert scans and all("GreaterThanOrEqual(order_date_key" in s for s in scans)


@pytest.mark.parametrize("name,scans", [("region_vs_average_window", 1), ("customer_concentration", 1),
                                        ("data_quality_checks", 3), ("fact_anomaly_counts", 1)])
def test_fact_scans_after_execution(star, name, scans):
    from salesstar.plans import breakdowns, quality, rankings
    fn = next(getattr(m, name) for m in (breakdowns, quality, rankings) if hasattr(m, name))
    df = fn(star)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("fact_sales.parquet") == scans


def test_keys_meet_dimensions_after_grouping(spark):
    # An anti-join would be moved below the grouping and shuffle every fact row.
    df = quality.data_quality_checks(seven_order_star(spark))
    assert "LeftAnti" not in df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("ask", [quality.missing_keys, quality.orphan_customer_keys, quality.foreign_key_violations])
def test_keys_meet_dimensions_without_a_join(spark, ask):
    assert "Join" not in ask(seven_order_star(spark))._jdf.queryExecution().optimizedPlan().toString()


def test_neighbouring_keys_are_counted_in_one_row(spark):
    # Negative, null and repeated keys, and the ends of the range.
    keys = [None, -(2 ** 63), 2 ** 63 - 1, -1, -64, -65, 0, 0, 63, 64, *range(6400, 12800)]
    rows = spark.createDataFrame([(k, i % 2) for k in keys for i in range(2)], "key bigint, part int")
    rows = rows.unionByName(spark.createDataFrame([(None, 2)], rows.schema))
    counted = aggregates.distinct_count(rows, ["part"], "key", "n")
    assert sorted(map(tuple, counted.collect())) == [(0, 6408), (1, 6408)]
    assert aggregates.distinct_count(rows.where("part = 2"), [], "key", "n").collect()[0]["n"] == 0
    plan_of_rows = counted._jdf.queryExecution().optimizedPlan().toString()
    assert "bit_or" in plan_of_rows


@pytest.mark.parametrize("ask", [publish.daily_category_region_sales, measures.evaluate_measures,
                                 measures.core_measures_by_category_region, quality.duplicate_order_ids])
def test_tasks_that_group_orders_go_by_their_number(spark, monkeypatch, ask):
    star, tasks = seven_order_star(spark), spark.sparkContext.defaultParallelism + 7
    many = star.with_fact(star.fact.crossJoin(spark.range(tasks)).drop("id"))
    monkeypatch.setattr(aggregates, "ROWS_PER_TASK", 7)
    assert f", {tasks}), REPARTITION_BY_NUM" in plan(ask(many))
