"""Demo user summary: export users and products, join them, average by sex.

Each stage is written as CSV with a header and read back by the next stage,
so the files are the hand-over points between steps. Spark writes each CSV
as a folder of part files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from callmart import schemas
from callmart.operators.users import mean_by, merge_users_products
from callmart.sources.tables import export_csv, read_csv

JOINED = T.StructType([
    T.StructField("id_user", T.LongType()), T.StructField("id_products", T.IntegerType()),
    T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.StringType()), T.StructField("income", T.DoubleType()),
    T.StructField("date_added_x", T.TimestampNTZType()), T.StructField("name_product", T.StringType()),
    T.StructField("date_added_y", T.TimestampNTZType()),
])

SUMMARY = T.StructType([T.StructField("sex", T.StringType()), T.StructField("age", T.DoubleType()),
                        T.StructField("income", T.DoubleType())])


@dataclass(frozen=True)
class SummaryPaths:
    users: str
    products: str
    joined: str
    summary: str


def user_summary(spark: SparkSession, users: DataFrame, products: DataFrame,
                 paths: SummaryPaths) -> DataFrame:
    """Write the four CSV stages and return the by-sex summary read back."""
    export_csv(users, paths.users)
    export_csv(products, paths.products)
    u = read_csv(spark, paths.users, schemas.USERS)
    p = read_csv(spark, paths.products, schemas.PRODUCTS)
    export_csv(merge_users_products(u, p, null_matches_null=False), paths.joined)
    joined = read_csv(spark, paths.joined, JOINED)
    export_csv(mean_by(joined, "sex", ("age", "income")), paths.summary)
    return read_csv(spark, paths.summary, SUMMARY)


def users_csv_round_trip(spark: SparkSession, users: DataFrame, path: str) -> DataFrame:
    """Export users to CSV with a header, then read them back with the declared schema."""
    export_csv(users, path)
    return read_csv(spark, path, schemas.USERS)
