"""Declared-schema scans of the marketplace's exported tables.

A table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of
files) or, for CSV exports, ``<tables_dir>/<name>.csv``.  Schemas are always
declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailwag import schemas


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


FORMAT_SETTING = "tailwag.tableFormat"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Scan one exported table with its declared schema (parquet or header CSV).

    Jobs read the format that the session's ``tailwag.tableFormat`` names,
    Parquet by default.  The library's own tables (a curated folder) are
    always Parquet.
    """
    if fmt is None:
        own = tables_dir.rstrip("/").endswith("/curated")
        fmt = "parquet" if own else spark.conf.get(FORMAT_SETTING, "parquet")
    schema = schemas.TABLES[name]
    path = table_path(tables_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    raise ValueError(f"unknown table format {fmt!r}")


#: Quotes are doubled and may hold line breaks, white space counts, and null (nothing) differs from empty text ("").
CSV_FORMAT = {"header": True, "encoding": "UTF-8", "multiLine": True, "lineSep": "\n", "escape": '"',
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: What a field with nothing in it reads as before it becomes null; no text holds it, so "" stays empty text.
CSV_READ = CSV_FORMAT | {"nullValue": "\0"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Header CSV with a declared schema (zip codes stay text)."""
    return spark.read.schema(schema).options(**CSV_READ).csv(path)


def read_checked_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The rows of a header CSV that fit the declared types, and the other lines as (reason, line).

    Write or collect them before counting: Spark parses only the fields it needs.
    """
    names = T.StructType([*schema, T.StructField("_line", T.StringType())])
    rows = spark.read.schema(names).options(**CSV_READ, columnNameOfCorruptRecord="_line").csv(path)
    texts = F.from_csv("_line", ", ".join(f"`{f.name}` string" for f in schema), {k: str(v) for k, v in CSV_READ.items() if k != "header"})
    unfit = [F.when(F.col(f.name).isNull() & texts[f.name].isNotNull(), f"{f.name} is no {f.dataType.simpleString()}")
             for f in schema if not isinstance(f.dataType, T.StringType)]
    reason = F.coalesce(*unfit, F.lit(f"not {len(schema)} fields"))
    return rows.where("_line is null").drop("_line"), rows.where("_line is not null").select(reason.alias("reason"), F.col("_line").alias("line"))
