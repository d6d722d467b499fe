"""Demo user and product operators: the left join and the mean by sex."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def merge_users_products(users: DataFrame, products: DataFrame,
                         null_matches_null: bool = True) -> DataFrame:
    """Left-join users to products on id_products, keeping both date columns.

    A user matching k product rows gives k rows. With null_matches_null a
    NULL id matches a NULL id (as a pandas merge does); otherwise it matches
    nothing. The clashing dates become date_added_x (user) and date_added_y
    (product).
    """
    p = products.select(F.col("id_products").alias("_p_id"), "name_product",
                        F.col("date_added").alias("date_added_y"))
    key = users["id_products"].eqNullSafe(p["_p_id"]) if null_matches_null else users["id_products"] == p["_p_id"]
    joined = users.join(p, key, "left")
    return joined.select("id_user", "id_products", "name", "age", "sex", "income",
                         F.col("date_added").alias("date_added_x"), "name_product", "date_added_y")


def mean_by(df: DataFrame, index: str = "sex", values: tuple[str, ...] = ("age", "income")) -> DataFrame:
    """Mean of each value column per non-NULL index value; NULL values are skipped."""
    return (df.filter(F.col(index).isNotNull()).groupBy(index)
            .agg(*[F.avg(v).cast("double").alias(v) for v in values]))
