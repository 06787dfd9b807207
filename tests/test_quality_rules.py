"""Row rules, grading and routing on hand-made drop files."""

from pyspark.sql import functions as F

from conftest import CLEAN_ROW, CORE_HEADER, csv_text, distinct_rows, drop_tables
from restock.operators import quality as Q
from restock.profiles import EXTENDED
from restock.sources.drops import parse_drops


def _flags(spark, files, profile=None, rules=()):
    df, dl = drop_tables(spark, files)
    p = parse_drops(df, dl)
    flags = Q.flag_rows(p.rows, profile or Q.CORE, rules)
    return p, flags


def _reasons(flags, name):
    return [list(r.reasons) for r in flags.filter(F.col("file_name") == name).orderBy("row_idx").collect()]


def test_single_row_cases(spark):
    files = {
        "clean.csv": csv_text(CORE_HEADER, [CLEAN_ROW]),
        "null_day.csv": csv_text(CORE_HEADER, ["1,,14,7.0,1"]),
        "day9.csv": csv_text(CORE_HEADER, ["1,9,14,7.0,1"]),
        "gap_neg.csv": csv_text(CORE_HEADER, ["1,2,14,-1,1"]),
        "hour_text.csv": csv_text(CORE_HEADER, ["1,2,abc,7.0,1"]),
        "bad_user.csv": csv_text(CORE_HEADER, ["invalid_user@id,2,14,7.0,1"]),
        "fraction.csv": csv_text(CORE_HEADER, ["1,2.5,14,7.0,1"]),
        "na_user.csv": csv_text(CORE_HEADER, ["N/A,2,14,7.0,1"]),
        "three.csv": csv_text(CORE_HEADER, ["1,9,abc,,1"]),
        "label_bad.csv": csv_text(CORE_HEADER, ["1,2,14,7.0,9999"]),
    }
    _, flags = _flags(spark, files)
    assert _reasons(flags, "clean.csv") == [[]]
    assert _reasons(flags, "null_day.csv") == [["null"]]
    assert _reasons(flags, "day9.csv") == [["out_of_range"]]
    assert _reasons(flags, "gap_neg.csv") == [["out_of_range"]]
    assert _reasons(flags, "hour_text.csv") == [["not_numeric"]]
    assert _reasons(flags, "bad_user.csv") == [[]]
    assert _reasons(flags, "fraction.csv") == [[]]
    assert _reasons(flags, "na_user.csv") == [["null"]]
    assert _reasons(flags, "three.csv") == [["null", "not_numeric", "out_of_range"]]
    assert _reasons(flags, "label_bad.csv") == [[]]


def test_duplicates_keep_first_and_compare_numbers_by_value(spark):
    files = {
        "dup.csv": csv_text(CORE_HEADER, [CLEAN_ROW, CLEAN_ROW, "1,2,14,7,1", "1,2,14,7.5,1"]),
        "other.csv": csv_text(CORE_HEADER, [CLEAN_ROW]),
    }
    p, flags = _flags(spark, files)
    assert _reasons(flags, "dup.csv") == [[], ["duplicate"], ["duplicate"], []]
    assert _reasons(flags, "other.csv") == [[]]
    d = {(r.file_name, r.row_idx): r.first_row_idx for r in Q.duplicate_rows(p.rows).collect()}
    assert d == {("dup.csv", 1): 0, ("dup.csv", 2): 0}


def test_missing_column_marks_every_row(spark):
    _, flags = _flags(spark, {"m.csv": csv_text("user_id,order_hour_of_day,days_since_prior,reordered",
                                                ["1,14,7.0,1", "2,15,7.0,1"])})
    assert _reasons(flags, "m.csv") == [["missing_column"], ["missing_column"]]


def test_criticality_boundaries():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    cases = [(True, 0, 10, "High"), (False, 6, 10, "High"), (False, 5, 10, "Medium"), (False, 3, 10, "Medium"),
             (False, 1, 10, "Medium"), (False, 1, 11, "Low"), (False, 0, 10, "None"), (False, 0, 0, "None"),
             (True, 0, 0, "High")]
    df = spark.createDataFrame([c[:3] for c in cases], "m boolean, bad long, total long")
    got = [r[0] for r in df.select(Q.criticality(F.col("m"), F.col("bad"), F.col("total"))).collect()]
    assert got == [c[3] for c in cases]


def test_percent_text_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 16), (3, 16), (5, 11), (0, 0), (1, 3), (2, 3)], "bad long, total long")
    got = [r[0] for r in df.select(Q.percent_text(F.col("bad"), F.col("total"))).collect()]
    assert got == ["6.2", "18.8", "45.5", "0.0", "33.3", "66.7"]


def test_edge_files_grade_and_route(spark):
    ten_clean = [distinct_rows(i) for i in range(10)]
    files = {
        "zero.csv": None,
        "header_only.csv": CORE_HEADER + "\n",
        "partial.csv": "user_id,order_dow\n",
        "wide.csv": csv_text(CORE_HEADER, ten_clean[:4] + [ten_clean[4] + ",x"] + ten_clean[5:]),
        "no_dow.csv": csv_text("user_id,order_hour_of_day,days_since_prior,reordered", ["1,14,7.0,1"] * 10),
        "extra.csv": csv_text(CORE_HEADER + ",store_region", [r + ",north" for r in ten_clean]),
        "one_bad_of_11.csv": csv_text(CORE_HEADER, [distinct_rows(i) for i in range(10)] + ["1,9,1,1.0,0"]),
        "five_bad.csv": csv_text(CORE_HEADER, ten_clean[:5] + ["1,9,1,1.0,0"] * 5),
        "gap_7_and_7.0.csv": csv_text(CORE_HEADER, ["1,2,14,7,1", "1,2,14,7.0,1"]),
    }
    df, dl = drop_tables(spark, files)
    p = parse_drops(df, dl)
    flags, stats = Q.grade(p)
    s = {r.file_name: (r.rows_total, r.rows_invalid, r.criticality, r.route) for r in stats.collect()}
    assert s["zero.csv"] == (0, 0, "High", "bad")
    assert s["header_only.csv"] == (0, 0, "None", "bad")
    assert s["partial.csv"] == (0, 0, "High", "bad")
    assert s["wide.csv"] == (0, 0, "High", "bad")
    assert s["no_dow.csv"] == (10, 10, "High", "bad")
    assert s["extra.csv"] == (10, 0, "None", "good")
    assert s["one_bad_of_11.csv"] == (11, 1, "Low", "split")
    assert s["five_bad.csv"] == (10, 5, "Medium", "split")
    assert s["gap_7_and_7.0.csv"] == (2, 1, "Medium", "split")
    routed = Q.route_rows(flags, stats)
    names = {(r.output_name, r.zone) for r in routed.filter("file_name = 'five_bad.csv'").collect()}
    assert names == {("good_five_bad.csv", "good"), ("bad_five_bad.csv", "bad")}
    # Good plus bad rows equal the parsed rows, each exactly once.
    assert routed.count() == p.rows.count() == routed.select("file_name", "row_idx").distinct().count()
    alerts = {r.file_name: (r.criticality, r.pct) for r in Q.quality_alerts(stats).collect()}
    assert alerts["five_bad.csv"] == ("Medium", "50.0") and "one_bad_of_11.csv" not in alerts


def test_rule_suite_counts(spark):
    files = {"s.csv": csv_text(CORE_HEADER, ["1,,14,7.0,1", "1,9,abc,7.0,1", "1,2,14,7.0,1"]),
             "m.csv": csv_text("user_id,order_dow", ["1,2"])}
    df, dl = drop_tables(spark, files)
    got = {(r.file_name, r.rule): (r.success, r.unexpected_count) for r in Q.rule_suite_results(parse_drops(df, dl)).collect()}
    assert len(got) == 20
    assert got[("s.csv", "not_null:order_dow")] == (False, 1)
    assert got[("s.csv", "between:order_dow")] == (False, 1)
    assert got[("s.csv", "between:order_hour_of_day")] == (False, 1)
    assert got[("s.csv", "exists:user_id")] == (True, None)
    assert got[("m.csv", "exists:order_hour_of_day")] == (False, None)
    assert got[("m.csv", "not_null:days_since_prior")] == (False, None)


def test_custom_rule_appends_reason(spark):
    files = {"c.csv": csv_text(CORE_HEADER, ["1,2,14,7.0,1.0", "1,2,14,8.0,9999", "1,9,14,9.0,WRONG_TYPE"])}
    _, flags = _flags(spark, files, rules=(Q.label_is_binary(),))
    assert _reasons(flags, "c.csv") == [[], ["custom:label_is_binary"], ["out_of_range", "custom:label_is_binary"]]
    _, plain = _flags(spark, files)
    assert _reasons(plain, "c.csv") == [[], [], ["out_of_range"]]


def test_extended_profile(spark):
    header = "order_dow,order_hour_of_day,days_since_prior_order,add_to_cart_order,department_id,aisle_id,reordered"
    files = {"e.csv": csv_text(header, ["2,14,7.0,3,4,24,1", "2,14,7.0,3,22,24,1", "2,14,7.0,3,4,UNKNOWN,1"]),
             "core.csv": csv_text(CORE_HEADER, ["1,2,14,7.0,1"])}
    _, flags = _flags(spark, files, EXTENDED)
    assert _reasons(flags, "e.csv") == [[], ["out_of_range"], ["not_numeric"]]
    assert _reasons(flags, "core.csv") == [["missing_column"]]


def test_long_integers_are_equal_only_digit_by_digit(spark):
    header, rest = "user_id,order_dow,order_hour_of_day,days_since_prior", ",1,2,3.0"
    users = ["9007199254740993", "9007199254740992", "+9007199254740993", "09007199254740993", "7", "7.0", " 7", "-9007199254740993"]
    parsed = parse_drops(*drop_tables(spark, {"a.csv": csv_text(header, [user + rest for user in users])}))
    found = sorted((r.row_idx, r.first_row_idx) for r in Q.duplicate_rows(parsed.rows).collect())
    assert found == [(2, 0), (3, 0), (5, 4), (6, 4)]


def test_own_suite_rules_judge_whole_files(spark):
    parsed = parse_drops(*drop_tables(spark, {"two.csv": csv_text(CORE_HEADER, [distinct_rows(1)] * 2),
                                              "one.csv": csv_text(CORE_HEADER, ["x,9,1,1,1"]), "head.csv": CORE_HEADER + "\n",
                                              "wide.csv": csv_text("a", ["1,2"])}))
    rules = [Q.FileRule("two_rows", F.count(F.lit(1)) >= 2), Q.FileRule("few_rows", F.count(F.lit(1)) < 2)]
    plain = {tuple(r) for r in Q.rule_suite_results(parsed).collect()}
    every = {tuple(r) for r in Q.rule_suite_results(parsed, rules=rules).collect()}
    assert plain < every and every - plain == {
        ("two.csv", "custom:two_rows", True, None), ("two.csv", "custom:few_rows", False, None),
        ("one.csv", "custom:two_rows", False, None), ("one.csv", "custom:few_rows", True, None),
        ("head.csv", "custom:two_rows", False, None), ("head.csv", "custom:few_rows", True, None)}
