"""Correct the loaded weather table where files have reordered or missing headers.

The load skips every file's first line and binds fields by position. That is
wrong for files whose header names the columns in another order, and it loses
the first line of files without a header. The repair reads only those files
again and writes their rows beside the loaded ones, with a list of the files.
Readers take a listed file's rows from the repair and all others from the load, so
no loaded file is rewritten, and the number of folders doesn't grow with the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions import weather as W
from tablelearn.plans.weather_files import KEY, n_fields, parse_weather, weather_lines
from tablelearn.sources import lines as LN
from tablelearn.sources.files import WEATHER_SCHEMA, write_table
from tablelearn.sources.workspace import new_folder

ROWS_SCHEMA = "file_name STRING, line_no BIGINT, " + ", ".join(f"{c} STRING" for c in W.COLUMNS)
MISREAD_SCHEMA = "file_name STRING, names ARRAY<STRING>"


def wrong_headers(lines: DataFrame) -> DataFrame:
    """(file_name, names) of the files that the load misreads: their columns in file order, or null without a header."""
    first = lines.where("line_no = 1")
    fields = LN.csv_rows(first.withColumn("n_fields", n_fields()), WEATHER_SCHEMA, header=False, keep=(*KEY, "n_fields"))
    names = F.array(*[W.clean(c) for c in W.COLUMNS])
    is_header = (F.col("n_fields") == len(W.COLUMNS)) & (F.array_sort(names) == F.array_sort(F.array(*[F.lit(c) for c in W.COLUMNS])))
    expected = F.array(*[F.lit(c) for c in W.COLUMNS])
    found = fields.select("file_name", F.when(is_header, names).alias("names"))
    return found.where(F.col("names").isNull() | (F.col("names") != expected))


def reread(lines: DataFrame, wrong: DataFrame) -> DataFrame:
    """The data lines of the files in `wrong`, with every field under its own name."""
    rows = LN.csv_rows(lines.join(wrong, "file_name"), WEATHER_SCHEMA, header=False, keep=(*KEY, "names"))
    rows = rows.where((F.col("line_no") > 1) | F.col("names").isNull())
    fields = F.array(*[F.col(c) for c in W.COLUMNS])
    own = [F.when(F.col("names").isNull(), F.col(c)).otherwise(F.get(fields, (F.array_position("names", F.lit(c)) - 1).cast("int"))).alias(c)
           for c in W.COLUMNS]
    return rows.select(*KEY, *own)


def repair(lines: DataFrame, table: str) -> None:
    """Write the list of misread files to `<table>/misread` and their right rows to `<table>/repaired`."""
    write_table(wrong_headers(lines), f"{table}/misread")
    write_table(reread(lines, lines.sparkSession.read.schema(MISREAD_SCHEMA).parquet(f"{table}/misread")), f"{table}/repaired")


def repaired_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows loaded to `<table>/loaded`, those of misread files replaced by their repaired ones."""
    read = lambda part, schema: spark.read.schema(schema).parquet(f"{table}/{part}")
    right = read("loaded", ROWS_SCHEMA).join(read("misread", MISREAD_SCHEMA), "file_name", "left_anti")
    return right.unionByName(read("repaired", ROWS_SCHEMA)).select(*KEY, *W.COLUMNS)


def weather_file_repair(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the weather files, repair the misread ones and return the table."""
    lines = weather_lines(spark, folder)
    out = out or new_folder(spark, "weather-repaired")
    write_table(parse_weather(lines), f"{out}/loaded")
    repair(lines, out)
    return repaired_rows(spark, out)
