"""The daily cube, lasting lookup keys and the layout for selections."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesstar import jobs
from salesstar.plans import cube, measures, quality, upkeep
from salesstar.star import read_star
from tests.conftest import data_dir
from tests.fixtures import seven_order_star
from tests.oracle import duck, rows_equal


@pytest.mark.parametrize("by,filters", [
    ([], None), (["category"], {"year": [2024, 2025]}), (["month", "segment"], {"region": ["North"], "category": ["Audio", "Garden"]}),
    (["full_date"], {"full_date": measures.Between("2025-03-01", "2025-03-20")})])
def test_cube_extended_by_new_lines_equals_the_fact(spark, scratch, by, filters):
    star = read_star(spark, data_dir("odd"))
    late = F.coalesce(F.col("order_id") % 3, F.lit(0)) == 0
    cube.add_to_cube(star.with_fact(star.fact.where(~late)), scratch)
    cube.add_to_cube(star.with_fact(star.fact.where(late)), scratch)
    found = cube.evaluate_cube(star, scratch, cube.CUBE_MEASURES, by, filters)
    assert not any("fact_sales" in file for file in found.inputFiles())
    want = measures.evaluate(star, cube.CUBE_MEASURES, by, filters)
    assert rows_equal(found.collect(), want.collect()) is None


def test_cube_refuses_what_it_does_not_hold(spark, scratch):
    with pytest.raises(ValueError):
        cube.evaluate_cube(read_star(spark, data_dir("odd")), scratch, ["total_sales"], by=["city"])


def test_repaired_amounts_pass_the_check(spark):
    star = read_star(spark, data_dir("odd"))
    assert quality.line_amount_check(star).count() > 0
    repaired = upkeep.repair_line_amounts(star.fact)
    assert quality.line_amount_check(star.with_fact(repaired)).count() == 0
    assert upkeep.repair_line_amounts(repaired).exceptAll(repaired).count() == 0


def test_new_labels_leave_known_keys_alone(spark):
    known = spark.createDataFrame([(3, "Ground"), (7, " Express "), (8, None)], "k int, mode string")
    used = spark.createDataFrame([(m,) for m in ["Ground ", "ground", "Express", None, "", "  ", "Ship", " Ship", *map(str, range(500))]],
                                 "mode string")
    once = upkeep.extend_lookup_dim(known, used, "mode", "k")
    rows = [tuple(r) for r in once.collect()]
    assert set(map(tuple, known.collect())) <= set(rows) and once.schema == known.schema
    added = {m: k for k, m in rows if k > 8}
    assert set(added) == {"ground", "Ship", *map(str, range(500))} and sorted(added.values()) == list(range(9, 511))
    again = upkeep.extend_lookup_dim(spark.createDataFrame(rows, known.schema), used.union(spark.createDataFrame([("Air",)], "mode string")),
                                     "mode", "k")
    assert set(map(tuple, again.collect())) == {*rows, (511, "Air")}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_selections_read_little_more_than_their_rows(spark, dataset):
    rows = jobs.store_fact_for_selections(spark, data_dir(dataset)).collect()
    want = duck(data_dir(dataset)).execute(upkeep.ROWS_PER_SELECTION_SQL).fetchall()
    assert rows_equal([tuple(r)[:4] for r in rows], want) is None
    stored = read_star(spark, data_dir(dataset)).fact.count()
    assert all(r["selected_rows"] <= r["rows_read"] <= r["selected_rows"] + stored / 10 and r["stored_rows"] == stored for r in rows)


def test_ship_modes_of_orders_are_added(spark):
    folder = data_dir("odd")
    known = {tuple(r) for r in read_star(spark, folder).ship_mode.collect()}
    rows = [tuple(r) for r in jobs.extend_ship_mode_dim(spark, folder).collect()]
    assert known <= set(rows) and len({k for k, _ in rows if k > max(k for k, _ in known)}) == len(rows) - len(known)


def test_cube_members_far_apart_take_no_more_room(spark, scratch):
    star = seven_order_star(spark)
    apart = star.with_fact(star.fact.withColumn("order_id", F.col("order_id") * 10_000_019 - 30_000_000))
    cube.add_to_cube(apart, scratch)
    members = spark.read.parquet(f"{scratch}/members")
    assert {kind for name, kind in members.dtypes if name in cube.COUNTED} == {"bigint"}
    assert cube.evaluate_cube(apart, scratch, ["total_orders", "total_customers"]).first() == (7, 3)
