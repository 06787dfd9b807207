"""Text files written one per partition value."""

from pyspark.sql import functions as F

from restock.sources.sinks import write_text_files

SCHEMA = "zone string, name string, line_no long, line string"


def written(spark, path):
    read = spark.read.option("basePath", path).text(path, wholetext=True)
    return {(r["zone"], r["name"]): r["value"] for r in read.collect()}


def test_files_are_read_back_under_their_names(spark, tmp_path):
    rows = [("good", name, i, None if i == 3 else f"{name} ü {i}") for name in ("a b.csv", "50%=x/y?#[1]^.csv", "it's:*{.csv", None)
            for i in (3, 1, 2)]
    path = f"{tmp_path}/out put"
    write_text_files(spark.createDataFrame(rows, SCHEMA), path, ["zone", "name"], ["line_no"])
    assert written(spark, path) == {("good", name): f"{name} ü 1\n{name} ü 2\n\n" for _, name, i, _ in rows}
    again = spark.createDataFrame([("good", "a b.csv", 1, "new")], SCHEMA)
    write_text_files(again, path, ["zone", "name"], ["line_no"])
    assert written(spark, path)["good", "a b.csv"] == "new\n" and len(written(spark, path)) == 4


def test_no_file_waits_for_all_others_to_be_moved(spark, tmp_path):
    lines = spark.range(40_000).select(F.floor(F.col("id") / 10).cast("string").alias("name"), F.col("id").alias("line_no"),
                                       F.col("id").cast("string").alias("line"))
    write_text_files(lines, str(tmp_path), ["name"], ["line_no"])
    assert len(list(tmp_path.glob("name=*/part-*.txt"))) == 4000
    assert (tmp_path / "name=7" / "part-00000.txt").read_text().split() == [str(i) for i in range(70, 80)]
