"""Published table versions: whole-table replacement without deleting anything.

Parquet folders cannot be updated in place, and overwriting a folder that
readers may be scanning exposes a half-written table. Jobs here therefore
write every result as a new numbered version under the table's folder,
``<table>/v=<n>``, and mark it complete last. Readers always take the
highest complete version, so they see either the old or the new table,
never a mix. A group of tables written together (one rebuild of the
marketplace state) shares one version folder and one completion marker.

Earlier versions stay where they are; removing them is left to the
storage's own retention tooling.

Tables that only grow use the same folders, but each version holds the rows
that one run added, and the table is all complete versions together. A run
that dies at any point of a write leaves an incomplete version, which no
reader counts, so the next run finds the rows missing and adds them again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

COMPLETE = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; fails if it already exists."""
    p, fs = _fs(spark, path)
    fs.create(p, False).close()


def versions(spark: SparkSession, base: str, complete_only: bool = True) -> list[int]:
    out = []
    for name in list_children(spark, base):
        if name.startswith("v=") and name[2:].isdigit():
            n = int(name[2:])
            if not complete_only or exists(spark, f"{base}/{name}/{COMPLETE}"):
                out.append(n)
    return sorted(out)


def current_version(spark: SparkSession, base: str) -> int | None:
    done = versions(spark, base)
    return done[-1] if done else None


def new_version_path(spark: SparkSession, base: str) -> str:
    """Path of the next, unused version folder under ``base``."""
    taken = versions(spark, base, complete_only=False)
    return f"{base.rstrip('/')}/v={(taken[-1] + 1) if taken else 1}"


def publish_tables(spark: SparkSession, base: str, tables: Iterable[tuple[str, DataFrame]]) -> str:
    """Write the tables into one new version folder and mark it complete last."""
    target = new_version_path(spark, base)
    for name, df in tables:
        df.write.mode("errorifexists").parquet(f"{target}/{name}")
    touch(spark, f"{target}/{COMPLETE}")
    return target


def publish_table(spark: SparkSession, base: str, df: DataFrame) -> str:
    """Write one table as a new version of ``base``; returns its folder."""
    target = new_version_path(spark, base)
    df.write.mode("errorifexists").parquet(f"{target}/data")
    touch(spark, f"{target}/{COMPLETE}")
    return target


def read_current(spark: SparkSession, base: str, name: str = "data") -> DataFrame:
    """The table ``name`` of the highest complete version under ``base``."""
    v = current_version(spark, base)
    if v is None:
        raise FileNotFoundError(f"no complete version under {base}")
    return spark.read.parquet(f"{base.rstrip('/')}/v={v}/{name}")


def append_rows(spark: SparkSession, base: str, df: DataFrame) -> None:
    """Add rows to the growing table at ``base``: all of them, or none after a crash."""
    target = new_version_path(spark, base)
    df.write.mode("errorifexists").parquet(target)
    touch(spark, f"{target}/{COMPLETE}")


def read_appended(spark: SparkSession, base: str) -> DataFrame | None:
    """The growing table at ``base``; None before its first rows."""
    done = versions(spark, base)
    return spark.read.parquet(*(f"{base.rstrip('/')}/v={n}" for n in done)) if done else None


def append_new_rows(spark: SparkSession, rows: DataFrame, base: str, key: str | list[str]) -> int:
    """Add to the growing table at ``base`` the rows whose key (one column or
    several) it does not hold yet, so that re-running the same input adds
    nothing. The first run creates the table even if it has no rows. Returns
    the number of rows added."""
    existing = read_appended(spark, base)
    fresh = (rows if existing is None else rows.join(existing.select(key), key, "left_anti")).cache()
    n = fresh.count()
    if n or existing is None:
        append_rows(spark, base, fresh)
    fresh.unpersist()
    return n
