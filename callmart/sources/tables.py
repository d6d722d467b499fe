"""Reading and writing the tables the jobs use.

Tables live as Parquet under a root folder, one `<name>.parquet` per table;
`read_table` checks the declared schema before any data is read, so a job
fails on a missing or retyped column before it writes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callmart import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Load table `name` from root and check it against its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    declared = schema if schema is not None else schemas.TABLES.get(name)
    if declared is not None:
        df = schemas.conform(df, declared, name)
    return df


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Load a database table or query in parallel over a numeric column.

    With partition_column, Spark splits the range lower..upper into
    `partitions` slices read by separate tasks, so a large source is not
    pulled through one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    return reader.load()


# Stands for an empty text in CSV files, where an empty field is a NULL.
EMPTY_TEXT = "\\e"
CSV_FORMAT = {
    "header": True, "nullValue": "", "escape": '"', "lineSep": "\n", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if f.dataType == T.StringType() else f"`{f.name}`"
                       for f in df.schema])


def export_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write df as CSV with a header row and no row-index column.

    `read_csv` with the same schema gives back the same rows: timestamps keep
    microseconds, texts their quotes, line breaks and white space, and an empty
    text is told from NULL by a marker (a text that starts like the marker gets
    one more backslash). Files with line breaks are read in one piece, so each
    holds at most rows_per_file rows.
    """
    marked = lambda c: F.when(c == "", EMPTY_TEXT).when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c)
    (_texts(df, marked).write.mode("overwrite").options(**CSV_FORMAT)
     .option("quoteAll", True).option("maxRecordsPerFile", rows_per_file).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV written by `export_csv`; without a schema, types are inferred."""
    reader = spark.read.options(**CSV_FORMAT).option("multiLine", True).option("mode", "FAILFAST")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True).option("preferDate", False)
    plain = lambda c: F.when(c == EMPTY_TEXT, "").when(c.startswith("\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c)
    return _texts(reader.csv(path), plain)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write df as a fresh Parquet table at path, optionally partitioned."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
