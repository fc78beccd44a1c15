"""Live sign-up: create each new account and its registration row exactly once.

Each username has a state of its own, which remembers that the stream has
given the name away. So a batch looks at its own requests, the states of the
names they ask for, and the accounts that existed when the stream began, but
not at all those created since.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from gavel.functions.crypto import password_digest
from gavel.operators.accounts import DEFAULT_ID_OFFSET, signup_problem
from gavel.streaming.batchlog import BatchLog

ACCOUNT_SCHEMA = (
    StructType().add("user_id", "long").add("username", "string").add("email", "string")
    .add("password_hash", "string").add("registered_at", "timestamp")
)
SOUND_COLUMNS = ["user_id", "username", "email", "password_hash", "registered_us"]
SOUND = "user_id long, username string, email string, password_hash string, registered_us long"


def accounts_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(spark, path, ACCOUNT_SCHEMA)


def sound_requests(requests: DataFrame, users: DataFrame, id_offset: int = DEFAULT_ID_OFFSET) -> DataFrame:
    """The accounts that requests ask for, without those that can't be accepted
    on their own. From here on there is no plain password."""
    taken = users.select("username", F.lit(True).alias("_taken")).dropDuplicates(["username"])
    return requests.join(taken, "username", "left").filter(signup_problem(F.col("_taken").isNotNull()).isNull()).select(
        (F.lit(id_offset) + F.col("request_id")).alias("user_id"), "username", "email",
        password_digest("username", "password").alias("password_hash"), F.unix_micros("submitted_at").alias("registered_us"),
    )


def first_request(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The state function per username: its earliest request, unless the name is gone."""
    if state.exists:
        return
    rows = pd.concat(frames).sort_values(["registered_us", "user_id"])
    state.update((int(rows["user_id"].iloc[0]),))
    yield rows[SOUND_COLUMNS].head(1)


def stream_registrations(
    requests: DataFrame, users: DataFrame, accounts_path: str, checkpoint: str,
    id_offset: int = DEFAULT_ID_OFFSET, trigger: dict | None = None,
) -> StreamingQuery:
    """Start the sign-up stream; accounts are stored per batch under ``accounts_path``."""
    created = sound_requests(requests, users, id_offset).groupBy("username").applyInPandasWithState(
        first_request, SOUND, "user_id long", "append", GroupStateTimeout.NoTimeout
    )
    accounts = created.withColumn("registered_at", F.timestamp_micros("registered_us"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        accounts_log(batch.sparkSession, accounts_path).write(batch_id, batch)

    writer = accounts.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def created_accounts(spark: SparkSession, accounts_path: str) -> DataFrame:
    """Accounts created by the stream so far, with their registration time."""
    return accounts_log(spark, accounts_path).read().select("user_id", "username", "registered_at")
