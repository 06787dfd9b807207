"""Exact positions match a plain sort, even with a hot group of identical rows."""

from pyspark.sql import functions as F

from restock.operators.ordinal import global_positions, rank_within


def test_global_positions_dense_and_ordered_with_hot_copies(spark):
    # A third of the rows share one key (identical copies).
    rows = [(i % 50, f"k{i % 50}") for i in range(600)] + [(7, "k7")] * 300
    df = spark.createDataFrame(rows, "key long, tag string").repartition(5)
    got = global_positions(df, ["key"], "pos", num_partitions=6).collect()
    assert sorted(r.pos for r in got) == list(range(len(rows)))
    by_pos = [r.key for r in sorted(got, key=lambda r: r.pos)]
    assert by_pos == sorted(r[0] for r in rows)


def test_global_positions_do_not_depend_on_partitioning(spark):
    rows = [(i * 7919 % 1000, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "key long, payload long")
    a = {r.payload: r.pos for r in global_positions(df.repartition(1), ["key", "payload"], "pos", 2).collect()}
    b = {r.payload: r.pos for r in global_positions(df.repartition(7), ["key", "payload"], "pos", 9).collect()}
    assert a == b


def test_rank_within_groups_across_blocks(spark):
    rows = [("a", n) for n in range(0, 500, 3)] + [("b", n) for n in (5, 1, 9)]
    df = spark.createDataFrame(rows, "g string, n long").repartition(4)
    got = rank_within(df, ["g"], "n", "r", block_rows=16).collect()
    for g in ("a", "b"):
        mine = sorted((r.n, r.r) for r in got if r.g == g)
        assert [r for _, r in mine] == list(range(len(mine)))


def test_global_positions_take_as_many_ranges_as_the_rows_need(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    placed = global_positions(session.range(200_000).selectExpr("199999 - id as key"), ["key"], "pos")
    assert placed.filter("key <> pos").count() == 0 and placed.count() == 200_000
    assert len({name for name in placed.inputFiles() if "/positions-" in name}) > 1
