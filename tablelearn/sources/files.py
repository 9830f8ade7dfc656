"""File readers and table writers.

The readers are thin on purpose: Spark's own CSV and Parquet sources do the
parsing, in PERMISSIVE mode, so a bad or missing field becomes null and extra
fields are dropped. Nothing here reads data on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# The five-column weather schema: every field a nullable string, bound by position.
WEATHER_SCHEMA = StructType(
    [StructField(n, StringType(), True) for n in ("temperature", "outlook", "humidity", "windy", "play")]
)

# The ad KPI schema of the tab-separated files.
KPI_SCHEMA = "ad_id BIGINT, kpi_class INT, kpi_value INT"

# Declared schemas of the stored tables.
OBS_SCHEMA = (
    "obs_id BIGINT, station_id BIGINT, observed_at TIMESTAMP, ingested_at TIMESTAMP, "
    "temperature STRING, outlook STRING, humidity STRING, windy STRING, play STRING, remarks STRING"
)
LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
VECTORS_SCHEMA = "vec_id BIGINT, dim INT, dense ARRAY<DOUBLE>, idx ARRAY<INT>, vals ARRAY<DOUBLE>"


def read_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """Comma-separated files with a header line that is skipped; columns bind by position."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str | None = None, sep: str = ","
) -> DataFrame:
    """Headerless delimited files. With no schema every column is a string named _c0, _c1, ..."""
    reader = spark.read.option("sep", sep).option("header", False).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table with its own schema."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Table `name` stored as `<folder>/<name>.parquet`, with a declared schema when given.

    Columns are matched by name; a declared type that the files do not hold
    makes the read fail instead of flowing on.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a DataFrame as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
