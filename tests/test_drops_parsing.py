"""Reading drops under their own headers."""

from pyspark.sql import functions as F

from conftest import CORE_HEADER, csv_text, drop_tables
from restock.sources.drops import drop_file_manifest, infer_column_types, parse_drops, preview_rows


def _rows(parsed, name):
    got = parsed.rows.filter(F.col("file_name") == name).orderBy("row_idx").collect()
    return [(r.row_idx, dict(r.cells)) for r in got]


def test_header_per_file_blank_lines_bom_crlf_and_quotes(spark):
    files = {
        "a.csv": "\ufeffuser_id,order_dow\r\n\r\n  \r\n1,2\r\n\r\n3,\"4\"\r\n",
        "b.csv": "order_dow,user_id\n\"5\",\"x,y\"\n7,\"say \"\"hi\"\"\"\n",
        "c.csv": "user_id,order_dow,extra\n1\n",
    }
    df, dl = drop_tables(spark, files)
    p = parse_drops(df, dl)
    assert _rows(p, "a.csv") == [(0, {"user_id": "1", "order_dow": "2"}), (1, {"user_id": "3", "order_dow": "4"})]
    assert _rows(p, "b.csv") == [(0, {"order_dow": "5", "user_id": "x,y"}),
                                 (1, {"order_dow": "7", "user_id": 'say "hi"'})]
    # A short row is padded with nulls.
    assert _rows(p, "c.csv") == [(0, {"user_id": "1", "order_dow": None, "extra": None})]


def test_null_tokens_become_null_other_text_kept(spark):
    tokens = ["", "NA", "N/A", "null", "NaN", "None", "#N/A", "n/a", "nan", "NULL", "<NA>", "-NaN", "1.#QNAN"]
    rows = [f"{t},keep" for t in tokens] + ["abc,keep", " 7,keep", "invalid_user@id,keep"]
    df, dl = drop_tables(spark, {"t.csv": csv_text("user_id,note", rows)})
    got = [c["user_id"] for _, c in _rows(parse_drops(df, dl), "t.csv")]
    assert got == [None] * len(tokens) + ["abc", " 7", "invalid_user@id"]


def test_manifest_readability_and_missing_columns(spark):
    files = {
        "empty.csv": None,
        "header_only.csv": CORE_HEADER + "\n",
        "partial_header.csv": "user_id,order_dow\n",
        "ragged.csv": csv_text(CORE_HEADER, ["1,2,14,7.0,1"] * 4 + ["1,2,14,7.0,1,9"] + ["2,2,14,7.0,1"] * 5),
        "no_dow.csv": csv_text("user_id,order_hour_of_day,days_since_prior,reordered", ["1,14,7.0,1"]),
        "notes.txt": "not a csv\n",
        "part.csv.tmp": CORE_HEADER + "\n",
    }
    df, dl = drop_tables(spark, files)
    m = {r.file_name: r for r in drop_file_manifest(parse_drops(df, dl)).collect()}
    assert set(m) == {"empty.csv", "header_only.csv", "partial_header.csv", "ragged.csv", "no_dow.csv"}
    assert (m["empty.csv"].readable, m["empty.csv"].header, m["empty.csv"].row_count) == (False, None, 0)
    assert m["empty.csv"].missing_columns == ["user_id", "order_dow", "order_hour_of_day", "days_since_prior"]
    assert (m["ragged.csv"].readable, m["ragged.csv"].row_count, m["ragged.csv"].missing_column) == (False, 0, True)
    assert (m["header_only.csv"].readable, m["header_only.csv"].row_count,
            m["header_only.csv"].missing_column) == (True, 0, False)
    assert m["partial_header.csv"].missing_columns == ["order_hour_of_day", "days_since_prior"]
    assert m["no_dow.csv"].missing_columns == ["order_dow"]


def test_row_positions_exact_across_blocks_and_partitions(spark):
    # Blank lines scattered through a file that spans many small blocks.
    body = []
    for i in range(300):
        body.append(f"{i},1,1,1.0,0")
        if i % 37 == 0:
            body.append("")
    df, dl = drop_tables(spark, {"big.csv": csv_text(CORE_HEADER, body), "small.csv": csv_text(CORE_HEADER, ["5,1,1,1.0,0"])})
    for parts in (1, 8):
        p = parse_drops(df.repartition(parts), dl.repartition(parts), block_lines=16)
        got = p.rows.filter("file_name = 'big.csv'").select("row_idx", F.col("cells")["user_id"].alias("u")).collect()
        assert sorted((r.row_idx, int(r.u)) for r in got) == [(i, i) for i in range(300)]


def test_repeated_header_names_stay_unique(spark):
    df, dl = drop_tables(spark, {"d.csv": "a,a,b\n1,2,3\n"})
    assert _rows(parse_drops(df, dl), "d.csv") == [(0, {"a": "1", "a.1": "2", "b": "3"})]


def test_infer_column_types(spark):
    text = csv_text("i,d,s,e,n,x", ["1,1.5,abc,,2,1e1", " 2 ,2,x,,,3", "-3,3,5,,4,2"])
    df, dl = drop_tables(spark, {"t.csv": text, "h.csv": "q\n"})
    got = {(r.file_name, r.column_name): r.inferred_type for r in infer_column_types(parse_drops(df, dl)).collect()}
    assert got == {("t.csv", "i"): "integer", ("t.csv", "d"): "double", ("t.csv", "s"): "string",
                   ("t.csv", "e"): "empty", ("t.csv", "n"): "double", ("t.csv", "x"): "double",
                   ("h.csv", "q"): "empty"}


def test_preview_rows_first_five(spark):
    df, dl = drop_tables(spark, {"p.csv": csv_text(CORE_HEADER, [f"{i},1,1,1.0,0" for i in range(7)])})
    got = preview_rows(parse_drops(df, dl)).collect()
    assert sorted(r.row_idx for r in got) == [0, 1, 2, 3, 4] and {r.row_count for r in got} == {7}
