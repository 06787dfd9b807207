"""Table sinks.

Every sink is a Parquet table partitioned by the run (or batch) that wrote
it, written with dynamic partition overwrite: repeating a run replaces its
own partitions and nothing else, so retries and replays never add rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from restock.sources import files

_UNSAFE = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")      # characters that Spark escapes in a partition's name
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` replacing only the partitions it contains."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_cols).format(fmt).save(path)


def read_written(written: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` that ``written`` was just saved to, also when no row was."""
    return written.sparkSession.read.schema(written.schema).parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a Parquet table, or return None when nothing was written there yet."""
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def max_id_excluding(existing: DataFrame | None, id_col: str, part_col: str, part_value) -> int:
    """Largest id of earlier partitions (0 when there are none): the base for new ids."""
    if existing is None:
        return 0
    row = existing.filter(F.col(part_col) != F.lit(part_value)).agg(F.max(id_col)).first()
    return int(row[0] or 0)


def folder_of(columns: list[str], values: tuple) -> str:
    """The folder of a partition, named and escaped as Spark does, so that Spark finds the values again."""
    return "/".join(f"{column}={_UNSAFE.sub(lambda c: f'%{ord(c[0]):02X}', value or '') or _NO_VALUE}"
                    for column, value in zip(columns, values))


def write_text_files(lines: DataFrame, path: str, partition_cols: list[str], order_cols: list[str]) -> None:
    """One text file per partition value, lines in ``order_cols`` order; a file that is there already is replaced.

    Rows of one output file are gathered into one task on purpose: a file is
    the unit being produced.  Tasks write the files in their final place, so a
    million small ones need not be moved one after the other at the end.
    """
    target = files.arrow_uri(path)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = FileSystem.from_uri(target)
        current = out = None
        for batch in batches:
            owners, texts = list(zip(*(batch[c] for c in partition_cols))), batch["line"].fillna("").tolist()
            cuts = [i for i in range(len(owners)) if i == 0 or owners[i] != owners[i - 1]]
            for start, end in zip(cuts, [*cuts[1:], len(owners)]):
                if out is None or owners[start] != current:
                    if out:
                        out.close()
                    current, folder = owners[start], f"{root}/{folder_of(partition_cols, owners[start])}"
                    store.create_dir(folder, recursive=True)
                    out = store.open_output_stream(f"{folder}/part-00000.txt")
                out.write(("\n".join(texts[start:end]) + "\n").encode())
        if out:
            out.close()
        yield pd.DataFrame({"done": [True]})

    lines.select(*[F.col(c).cast("string").alias(c) for c in partition_cols], *order_cols, "line") \
        .repartition(*[F.col(c) for c in partition_cols]) \
        .sortWithinPartitions(*partition_cols, *order_cols) \
        .select(*partition_cols, "line").mapInPandas(write, "done boolean").count()
