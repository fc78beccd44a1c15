"""A copy of the auction tables for outside analysts: no names, contact data or
free text about people, and user ids replaced so that the tables still join.

Ids pass through a keyed permutation of all 64-bit integers. So equal ids stay
equal, different ones never collide, and no table of pairs has to be kept. The
key stays inside a Python function: as an argument of a built-in function it
would show up in query plans and event logs.
"""

from __future__ import annotations

import hashlib
import secrets

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gavel.session import dataset_key, work_path
from gavel.sources.schemas import RAW_SCHEMAS
from gavel.sources.tables import load_tables
from gavel.sources.warehouse import publish_tables

USER_IDS = {"user_id", "seller_id", "bidder_id", "author_id", "reporter_id", "reported_user_id"}
LEFT_OUT = {"username", "email", "password", "password_hash", "tracking_no", "ship_to", "comment"}
LEFT_OUT_OF = {"report_requests": {"description"}, "withdrawal_requests": {"reason"}}
ROUNDS = 8


def permute_ids(ids: np.ndarray, secret: str) -> np.ndarray:
    """A permutation of the 64-bit integers that depends on ``secret``: a Feistel
    network, whose halves change in turn by a keyed hash of the other."""
    key = hashlib.sha256(secret.encode()).digest()
    values = ids.astype(np.int64).view(np.uint64)
    left, right = values >> np.uint64(32), values & np.uint64(2**32 - 1)
    for turn in range(ROUNDS):
        hashes = (hashlib.blake2b(int(half).to_bytes(4), digest_size=4, key=key, salt=bytes([turn])).digest() for half in right)
        mask = np.fromiter((int.from_bytes(h) for h in hashes), np.uint64, len(right))
        left, right = right, left ^ mask
    return ((left << np.uint64(32)) | right).view(np.int64)


def anonymous(name: str, rows: DataFrame, secret: str) -> DataFrame:
    """The table ``name`` without personal columns and with pseudonyms for user ids."""

    @pandas_udf("long")
    def pseudonym(ids: pd.Series) -> pd.Series:
        distinct, places = np.unique(ids.to_numpy(), return_inverse=True)
        return pd.Series(permute_ids(distinct, secret)[places])

    def shown(column: str) -> F.Column:
        if column not in USER_IDS:
            return F.col(column)
        # Nulls would turn the ids of a batch into floats, which round large ones.
        return F.when(F.col(column).isNotNull(), pseudonym(F.coalesce(column, F.lit(0)))).alias(column)

    hidden = LEFT_OUT | LEFT_OUT_OF.get(name, set())
    return rows.select(*(shown(column) for column in rows.columns if column not in hidden))


def anonymous_export(spark: SparkSession, root: str, target: str, secret: str) -> DataFrame:
    """Publish all tables under ``target``. Exports with the same ``secret`` join
    with each other; it is written nowhere. One row per table: ``n_rows`` and
    ``n_users``, the distinct users in all its columns."""
    t = load_tables(spark, root)
    tables = {name: anonymous(name, t[name], secret) for name in RAW_SCHEMAS}
    version = publish_tables(spark, target, tables.items())
    counts = []
    for name, rows in tables.items():
        written = spark.read.schema(rows.schema).parquet(f"{version}/{name}")
        users = [F.col(column) for column in written.columns if column in USER_IDS]
        n_users = written.select(F.explode(F.array(*users)).alias("id")).filter("id IS NOT NULL").distinct().count() if users else 0
        counts.append((name, written.count(), n_users))
    return spark.createDataFrame(counts, "table_name string, n_rows long, n_users long")


def anonymous_export_job(spark: SparkSession, root: str) -> DataFrame:
    """An export that joins with no other: its secret is drawn at random."""
    return anonymous_export(spark, root, work_path(spark, "export", dataset_key(root)), secrets.token_hex(32))


# ------------------------------------------------------------- reference SQL


def _count_sql(name: str) -> str:
    users = [field.name for field in RAW_SCHEMAS[name].fields if field.name in USER_IDS]
    ids = " UNION ALL ".join(f"SELECT {column} AS id FROM {name}" for column in users) or "SELECT NULL AS id"
    return f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS n_rows, (SELECT count(DISTINCT id) FROM ({ids})) AS n_users"


ANONYMOUS_EXPORT_SQL = " UNION ALL ".join(map(_count_sql, RAW_SCHEMAS))
