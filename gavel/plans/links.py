"""Link check: rows that point to users, listings or categories that don't exist.

Every link is counted, and the rows that break one are copied to a quarantine
for repair. The checked tables stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.session import dataset_key, work_path
from gavel.sources.tables import load_tables
from gavel.sources.warehouse import publish_tables

#: Per parent table its key, and the columns that hold one.
LINKS = {
    ("users", "user_id"): (
        ("listings", "seller_id"), ("listing_requests", "seller_id"), ("bids", "bidder_id"), ("wishlist", "user_id"),
        ("feedback_requests", "author_id"), ("report_requests", "reporter_id"), ("report_requests", "reported_user_id"),
    ),
    ("listings", "item_id"): (
        ("bids", "item_id"), ("wishlist", "item_id"), ("report_requests", "item_id"), ("order_events", "order_id"),
        ("feedback_requests", "order_id"),
    ),
    ("categories", "category_id"): (("listings", "category_id"), ("listing_requests", "category_id")),
}


def count_orphans(child: DataFrame, column: str, parents: DataFrame, key: str) -> DataFrame:
    """One row: ``n_rows`` of ``child``, ``n_null``, ``n_orphans`` and
    ``n_orphan_values``. Rows are counted by value before they meet the parents."""
    values = child.groupBy(F.col(column).alias("_value")).agg(F.count("*").alias("_n"))
    known = parents.select(F.col(key).alias("_value"), F.lit(True).alias("_known")).distinct()
    is_orphan = F.col("_value").isNotNull() & F.col("_known").isNull()

    def total(value) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0))

    return values.join(known, "_value", "left").agg(
        total("_n").alias("n_rows"),
        total(F.when(F.col("_value").isNull(), F.col("_n"))).alias("n_null"),
        total(F.when(is_orphan, F.col("_n"))).alias("n_orphans"),
        F.count_if(is_orphan).alias("n_orphan_values"),
    )


def check_links(spark: SparkSession, root: str, quarantine: str) -> DataFrame:
    """One row per link, also when nothing is wrong. The orphan rows go to a new
    version of ``quarantine``, in a table for each link."""
    t = load_tables(spark, root)
    counts, orphans = [], []
    for (parent, key), children in LINKS.items():
        for table, column in children:
            names = (F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(parent).alias("parent_table"))
            counts.append(count_orphans(t[table], column, t[parent], key).select(*names, "*"))
            known = t[parent].select(F.col(key).alias("_known"))
            rows = t[table].filter(F.col(column).isNotNull()).join(known, F.col(column) == F.col("_known"), "left_anti")
            orphans.append((f"{table}.{column}", rows))
    publish_tables(spark, quarantine, orphans)
    return reduce(DataFrame.unionByName, counts)


def check_links_job(spark: SparkSession, root: str) -> DataFrame:
    return check_links(spark, root, work_path(spark, "quarantine", dataset_key(root)))


# ------------------------------------------------------------- reference SQL

CHECK_LINKS_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table, count(*) AS n_rows,
       count(*) FILTER ({column} IS NULL) AS n_null, count({column}) FILTER (NOT found) AS n_orphans,
       count(DISTINCT {column}) FILTER (NOT found) AS n_orphan_values
FROM (SELECT {column}, {column} IN (SELECT {key} FROM {parent}) AS found FROM {table})
"""
    for (parent, key), children in LINKS.items()
    for table, column in children
)
