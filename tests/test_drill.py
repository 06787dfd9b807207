"""Chunking and seeded corruption laws."""

import pytest
from pyspark.sql import functions as F

from restock.operators import chunking as K
from restock.operators import corruption as X
from restock.plans import drill as D
from restock.profiles import EXTENDED
from restock.sources.drops import parse_drops
from restock.operators import quality as Q


def _orders(spark, n, same=False):
    rows = [(i if not same else 1, 1, 7, 2, 14, 7.0, 3, 4, 24, 1) for i in range(n)]
    schema = ("line_id long, order_id long, user_id long, order_dow int, order_hour_of_day int, "
              "days_since_prior double, add_to_cart_order int, department_id int, aisle_id int, reordered int")
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("n,sizes", [(25, [10, 10, 5]), (20, [10, 10]), (1, [1])])
def test_chunk_by_size(spark, n, sizes):
    c = K.chunk_by_size(_orders(spark, n))
    got = {r.chunk_name: r["count"] for r in c.groupBy("chunk_name").count().collect()}
    assert [got[k] for k in sorted(got)] == sizes and sorted(got)[0] == "chunk_0001.csv"


def test_chunk_fixed_count_cycles_and_truncates(spark):
    c = K.chunk_fixed_count(_orders(spark, 5), 3, "base")
    got = sorted((r.file_name, r.j, r.line_id) for r in c.collect())
    assert len(got) == 30 and got[:6] == [("base_part1.csv", j, j % 5) for j in range(6)]
    assert K.chunk_fixed_count(_orders(spark, 100), 10, "b").count() == 100
    with pytest.raises(ValueError):
        K.chunk_fixed_count(_orders(spark, 0), 3, "b")


def _cells(spark, n=5):
    chunks, _ = D.chunked(_orders(spark, n))
    return X.text_cells(chunks, X.EXTENDED_COLUMNS, D.GAP_SOURCE)


def test_each_fault_is_visible(spark):
    base = _cells(spark)
    clean = {r.row_idx: tuple(r[c] for c in X.EXTENDED_COLUMNS) for r in base.collect()}
    for fault in ("null", "range", "category", "type", "outlier"):
        got = X.apply_faults(base, F.lit(fault)).collect()
        changed = [r for r in got if tuple(r[c] for c in X.EXTENDED_COLUMNS) != clean[r.row_idx]]
        assert len(got) == 5 and len(changed) == 1 and changed[0].hit, fault
    dup = X.apply_faults(base, F.lit("duplicate")).collect()
    assert len(dup) == 6 and max(r.row_idx for r in dup) == 5
    schema = X.apply_faults(base, F.lit("schema")).collect()
    keys = set(schema[0].cells)
    assert keys == set(X.EXTENDED_COLUMNS) | {"unexpected_field"} or len(keys) == 6
    with pytest.raises(ValueError):
        X.corrupt_files(base, "bogus")


def test_corruption_does_not_depend_on_partitioning(spark):
    orders = _orders(spark, 200)
    a = D.drill_files(orders).select("file_name", "row_idx", "cells").collect()
    b = D.drill_files(orders.repartition(7)).select("file_name", "row_idx", "cells").collect()
    key = lambda r: (r.file_name, r.row_idx)
    assert sorted([(key(r), sorted(r.cells.items())) for r in a]) == sorted([(key(r), sorted(r.cells.items())) for r in b])


def test_noise_levels(spark):
    chunks, _ = D.chunked(_orders(spark, 10))
    cells = X.text_cells(chunks, X.CORE_COLUMNS)
    full = X.inject_noise(cells, 1.0).collect()
    assert len(full) > 10
    assert any(v is None for r in full for v in r.cells.values())
    assert sum(1 for r in full if r.cells.get("user_id") == X.BAD_USER_ID) == (0 if full[0].dropped == "user_id" else 1)
    none = X.inject_noise(cells, 0.0, ("cells", "duplicates", "bad_id")).collect()
    assert sorted((r.row_idx, r.cells["user_id"]) for r in none) == [(i, "7") for i in range(10)]
    with pytest.raises(ValueError):
        X.inject_noise(cells, 1.5)


def test_extended_rules_catch_drill_faults(spark):
    out = D.fault_detection(_orders(spark, 300), share=1.0).collect()
    assert out
    for r in out:
        if r.fault == "schema":
            assert r.missing_column or r.rows_bad == r.clean_rows_bad
        else:
            assert r.hit_row_bad and r.rows_bad >= r.clean_rows_bad
        if r.fault == "duplicate":
            assert r.rows_bad == r.clean_rows_bad + 1


def test_own_fault_runs_only_on_the_files_that_drew_it(spark):
    size = 5
    rows = [(f"chunk_{n:04d}.csv", i, size, 1, 2, i if i else None, 4, 5, 6, 0) for n in range(400) for i in range(size)]
    cells = X.text_cells(spark.createDataFrame(rows, ["chunk_name", "row_idx", "chunk_rows", *X.EXTENDED_COLUMNS]), X.EXTENDED_COLUMNS)
    seen = []

    def late(files):
        seen.append(files.select("chunk_name").distinct().count())
        return files.withColumn("days_since_prior_order", F.col("days_since_prior_order").cast("int") + 100).drop("aisle_id")

    got = X.corrupt_files(cells, own_faults={"late": late}).collect()
    hit = [r for r in got if r.fault == "late"]
    assert seen == [len(hit) // size] and seen[0] > 0
    assert all(r.file_name == r.chunk_name.replace(".csv", "_err_late.csv") and "aisle_id" not in r.cells for r in hit)
    assert {(r.row_idx, r.cells["days_since_prior_order"]) for r in hit} == \
        {(0, None), (1, "101"), (2, "102"), (3, "103"), (4, "104")}
    assert {r.fault for r in got} == {None, "late", *X.FAULTS}
    assert len({r.chunk_name for r in got}) == 400
    named = X.corrupt_files(cells, "late", own_faults={"late": late})
    assert named.filter("fault = 'late'").count() == 400 * size
    for wrong in ({"fault": "early", "own_faults": {"late": late}}, {"own_faults": {"null": late}}, {"fault": "late"}):
        with pytest.raises(ValueError):
            X.corrupt_files(cells, **wrong)


def test_drill_files_are_rendered_in_one_pass(spark):
    orders = _orders(spark, 95)
    lines = D.file_lines(D.drill_files(orders))
    assert "Union" not in lines._jdf.queryExecution().optimizedPlan().toString()
    per_file = {r.file_name: r.n for r in lines.groupBy("file_name").agg(F.count("*").alias("n")).collect()}
    assert len(per_file) == 10
    assert all(n == (6 if name.startswith("chunk_0010") else 11) + ("duplicate" in name) for name, n in per_file.items())
