"""Typed scans of the auction tables.

Each table is read from ``<root>/<name>.parquet`` and checked against its
declared schema: a missing column, or one of another type, fails the read
instead of being guessed or cast. Only the file footers are consulted for
the check; the scan itself stays lazy, so Catalyst still prunes columns and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A table's stored columns do not match its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, df: DataFrame) -> None:
    """Raise SchemaMismatch unless every declared column exists with its type."""
    declared = RAW_SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared columns, in declared order."""
    df = spark.read.parquet(table_path(root, name))
    check_schema(name, df)
    return df.select(*[f.name for f in RAW_SCHEMAS[name].fields])


class AuctionTables:
    """Lazy, cached access to the raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def register_views(self) -> None:
        """Expose every table to Spark SQL under its own name."""
        for name in RAW_SCHEMAS:
            self[name].createOrReplaceTempView(name)


def load_tables(spark: SparkSession, root: str) -> AuctionTables:
    """Typed access to all raw auction tables under ``root``."""
    return AuctionTables(spark, root)
