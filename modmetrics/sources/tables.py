"""Day-partitioned output tables in Spark's catalogue.

A table is created with its schema and partitioned by ``year``, ``month`` and
``day``.  Rows are written once, with Spark's partition overwrite: a rerun replaces
the days it covers and no others, and days left without rows are dropped.  A table
lives where the catalogue keeps its database, or, if a path is given, there.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modmetrics.config import as_date
from modmetrics.schemas import PARTITION_COLUMNS
from modmetrics.sources.scan import on_load_days, path_exists


def _parts(d: dt.date) -> dict[str, str]:
    return {"year": f"{d.year:04d}", "month": f"{d.month:02d}", "day": f"{d.day:02d}"}


def _partition(d: dt.date) -> str:
    return "PARTITION (" + ", ".join(f"{column} = '{value}'" for column, value in _parts(d).items()) + ")"


def database_at(spark: SparkSession, root: str) -> str:
    """The catalogue's database for the tables kept in a folder."""
    name = f"modmetrics_{hashlib.md5(root.encode()).hexdigest()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{root}'")
    return name


class DayTable:
    """The table ``name`` (``database.table``) with a fixed schema, created if it is absent.

    With a ``path`` the rows are kept there, and a table that another session left
    at this place is taken up again.
    """

    def __init__(self, spark: SparkSession, name: str, schema: T.StructType, path: str | None = None):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.path = path
        if spark.catalog.tableExists(name):
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"OPTIONS ('partitionOverwriteMode' = 'dynamic') PARTITIONED BY ({', '.join(PARTITION_COLUMNS)})"
            + (f" LOCATION '{path}'" if path else "")
        )
        if path and path_exists(spark, path):
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")

    def partitions(self) -> list[dt.date]:
        """Dates of the partitions that the catalogue lists."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(dt.date(*(int(part.split("=")[1]) for part in r[0].split("/"))) for r in rows)

    def read(self, days: Iterable[dt.date | str] | None = None) -> DataFrame:
        """The stored rows, optionally of some days only."""
        df = self.spark.table(self.name)
        return df if days is None else df.where(on_load_days(days))

    def conform(self, df: DataFrame) -> DataFrame:
        """Columns in table order, cast to the table's types."""
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def _sorted(self, df: DataFrame, sort_by: list[str] | None) -> DataFrame:
        out = self.conform(df)
        return out.sortWithinPartitions(*PARTITION_COLUMNS, *sort_by) if sort_by else out

    def replace_days(
        self, df: DataFrame, days: Iterable[dt.date | str], sort_by: list[str] | None = None
    ) -> list[dt.date]:
        """Replace the partitions ``days`` with the rows of ``df`` that belong to them.

        Each listed day ends up holding exactly its new rows; days without any are
        dropped and unlisted days stay.  Returns the days that have rows.
        """
        wanted = sorted({as_date(d) for d in days})
        rows = df.where(on_load_days(wanted))
        if len(wanted) > 1:  # else every task would write a file for every day
            rows = rows.hint("rebalance", *PARTITION_COLUMNS)
        written = Observation()
        counts = [F.count_if(on_load_days([d])).alias(d.isoformat()) for d in wanted]
        self._sorted(rows, sort_by).observe(written, *counts).write.insertInto(self.name, overwrite=True)
        filled = [d for d in wanted if written.get[d.isoformat()]]
        self.drop_days(set(wanted) - set(filled))
        return filled

    def append(self, df: DataFrame, sort_by: list[str] | None = None) -> None:
        """Append rows; each lands in the partition its own date columns name."""
        self._sorted(df, sort_by).write.insertInto(self.name)

    def drop_days(self, days: Iterable[dt.date]) -> None:
        """Drop partitions with their rows; days that have none are passed over."""
        gone = sorted(set(days) & set(self.partitions()))
        if not gone:
            return
        if self.path:  # the catalogue does not delete the files of a table kept elsewhere
            columns = [f for f in self.schema.fields if f.name not in PARTITION_COLUMNS]
            nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in columns)
            for r in self.read(gone).select(*PARTITION_COLUMNS).distinct().collect():
                day = _partition(dt.date(*map(int, r)))
                self.spark.sql(f"INSERT OVERWRITE {self.name} {day} SELECT {nothing} WHERE false")
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(_partition, gone))}")

    def row_counts(self, days: Iterable[dt.date]) -> DataFrame:
        """Rows stored per listed day, 0 for days without a partition."""
        wanted = [tuple(_parts(as_date(d)).values()) for d in sorted({as_date(d) for d in days})]
        keys = self.spark.createDataFrame(wanted, ", ".join(f"{c} string" for c in PARTITION_COLUMNS))
        counts = self.read(days).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))
        return keys.join(counts, PARTITION_COLUMNS, "left").select(
            F.lit(self.name.split(".")[-1]).alias("table_name"),
            *PARTITION_COLUMNS,
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        )


def replace_load_days(df: DataFrame, path: str, days: Iterable[dt.date]) -> None:
    """Write the rows of each load day to its own partition under ``path``; other days stay."""
    for d in days:
        leaf = "/".join(f"{column}={value}" for column, value in _parts(d).items())
        df.where(on_load_days([d])).drop(*PARTITION_COLUMNS).write.mode("overwrite").parquet(f"{path}/{leaf}")
