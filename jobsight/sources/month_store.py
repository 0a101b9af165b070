"""A table whose months are replaced whole, with every earlier version still readable.

Rows of a delivery go to a folder of their own.  What readers see is decided by a
small list that names, for each version and month, the delivery that holds the
month's rows.  The list of a new version is one file, written last: until it is
there, readers get the version before, also if the delivery fails half-way.  No
file is ever changed, so a reader never meets a half-written month.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

_VERSION_SCHEMA = "version bigint, period date, delivery string"


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class MonthStore:
    """Rows with a ``period`` (the first day of their month), stored below ``root``.

    One job at a time may deliver; any number may read.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root = spark, root.rstrip("/")
        self.columns = schema.fieldNames()
        kept = [field for field in schema.fields if field.name != "period"]
        # Dates and ids come from folder names.
        self._schema = StructType(kept).add("delivery", StringType()).add("period", DateType())

    def versions(self) -> DataFrame:
        """(version, period, delivery): where each version has each month."""
        return read_if_there(self.spark, f"{self.root}/versions", _VERSION_SCHEMA)

    def latest(self) -> int:
        """Number of the newest version; 0 before the first delivery."""
        return self.versions().agg(F.max("version")).first()[0] or 0

    def deliver(self, rows: DataFrame, months: Iterable[date]) -> int:
        """Replace ``months`` by their ``rows``, leave all others, and return the new version.

        A month without rows becomes empty.  Rows of other months, or without
        one, are an error, since they would go missing unnoticed.
        """
        months = sorted(set(months))
        inside = F.coalesce(F.col("period").isin(months), F.lit(False))
        checked = F.when(inside, F.col("period")).otherwise(F.raise_error(F.lit("a row belongs to none of the delivered months")))
        delivery, version = uuid.uuid4().hex, self.latest()
        checked_rows = rows.select(*self.columns).withColumn("period", checked.cast("date"))
        folder = f"{self.root}/months/delivery={delivery}"
        checked_rows.hint("rebalance", "period").write.partitionBy("period").parquet(folder)
        before = self.versions().filter((F.col("version") == version) & ~F.col("period").isin(months))
        new = self.spark.createDataFrame([(m, delivery) for m in months], "period date, delivery string")
        listed = before.select("period", "delivery").unionByName(new)
        listed = listed.select(F.lit(version + 1).cast("bigint").alias("version"), "period", "delivery")
        # A single file, so the new version appears at once or not at all.
        listed.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        return version + 1

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of ``version`` (default: the newest); only its months' folders are read."""
        chosen = self.latest() if version is None else version
        months: dict[str, list[date]] = {}
        for row in self.versions().filter(F.col("version") == chosen).collect():
            months.setdefault(row["delivery"], []).append(row["period"])
        if not months:
            if version:
                raise ValueError(f"{self.root} has no version {version}")
            return self.spark.createDataFrame([], self._schema).select(*self.columns)
        wanted = F.lit(False)
        for delivery, periods in months.items():
            wanted |= (F.col("delivery") == delivery) & F.col("period").isin(periods)
        return self.spark.read.schema(self._schema).parquet(f"{self.root}/months").filter(wanted).select(*self.columns)
