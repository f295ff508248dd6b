"""Typed copies of the raw document exports, for jobs that read only what changed.

The time that tells whether a document changed lies inside its text, so finding the changed documents of an export
means parsing all of them. A typed copy parses each version of a document once and keeps it in a folder per day of
that time. Readers of changes then open only the days since their mark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.sources.raw import scan_raw_transactions, scan_raw_wallets
from chainmart.tables import ts_lit


class TypedCopy:
    """All versions of a raw store's documents as typed rows, by run and day.

    A run adds new and changed documents, and for each version that it ends (the document changed or left the export)
    a row with ``live`` false beside that version, on the same day. So a reader of some days sees which of their
    versions still stand. A run that is repeated after a failure replaces only its own rows.
    """

    def __init__(self, spark: SparkSession, path: str, scan: Callable[[DataFrame], DataFrame], time: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.scan = scan
        self.time = time
        self.typed = scan(spark.createDataFrame([], "doc_id string, doc string")).schema

    def update(self, docs: DataFrame, run: int) -> None:
        """Bring the copy up to an export (unique ``doc_id``); only new and changed documents are parsed.

        Documents that the scan skips leave no row, and are parsed again by the next run.
        """
        known = self._standing(self._versions().filter(F.col("run") < run))
        export = docs.select("doc_id", "doc", F.md5("doc").alias("digest"))
        same = known.select("doc_id", "digest")
        changed = export.join(same, ["doc_id", "digest"], "left_anti")
        added = self.scan(changed).join(changed.select("doc_id", "digest"), "doc_id").withColumn("live", F.lit(True))
        ended = known.join(export.select("doc_id", "digest"), ["doc_id", "digest"], "left_anti").withColumn("live", F.lit(False))
        rows = added.unionByName(ended.select(added.columns)).withColumn("day", F.to_date(self.time))
        rows.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(f"{self.path}/run={run}")

    def changed_since(self, mark) -> DataFrame:
        """The documents whose time is after ``mark``, as the scan gives them; all documents without a mark."""
        versions = self._versions()
        if mark is not None:
            versions = versions.filter((F.col("day") >= F.to_date(ts_lit(mark))) & (F.col(self.time) > ts_lit(mark)))
        return self._standing(versions).select(self.typed.fieldNames())

    def _versions(self) -> DataFrame:
        schema = self.typed.simpleString()[len("struct<"):-1] + ",digest:string,live:boolean,run:int,day:date"
        try:
            return self.spark.read.schema(schema.replace(":", " ")).parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema.replace(":", " "))

    @staticmethod
    def _standing(versions: DataFrame) -> DataFrame:
        """The newest version of each document, unless a run ended it without a successor among ``versions``."""
        newest = F.max_by(F.struct(*versions.columns), F.struct("run", "live")).alias("v")
        return versions.groupBy("doc_id").agg(newest).select("v.*").filter("live")


def transaction_copy(spark: SparkSession, store: str) -> TypedCopy:
    return TypedCopy(spark, f"{store.rstrip('/')}/transactions", scan_raw_transactions, "fetched_at")


def wallet_copy(spark: SparkSession, store: str) -> TypedCopy:
    return TypedCopy(spark, f"{store.rstrip('/')}/wallets", scan_raw_wallets, "last_updated")
