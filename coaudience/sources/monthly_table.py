"""A Parquet table partitioned by month, where each partition is loaded or replaced atomically.

    <path>/comment_month=2022-01/load=000002-3f9c41d0/part-....parquet
                                                     /_FINISHED

Readers use each month's latest load that has a completion marker. The marker is written last, so
failed loads are never visible and a month stays readable while it is being replaced. Superseded
loads are never deleted here; cleanup is left to the storage retention policy.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coaudience.filesystem import HadoopDirectory
from coaudience.sources.tables import empty_table

MONTH = "comment_month"
COMPLETION_MARKER = "_FINISHED"


class MonthlyTable:
    """A single-writer table partitioned by month. ``schema`` excludes ``comment_month``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._schema = f"{schema}, {MONTH} string"

    def _current_loads(self) -> dict[str, str]:
        markers = (
            path.split("/")
            for path in self._folder.glob(f"{MONTH}=*/load=*/{COMPLETION_MARKER}")
        )
        return {
            month_dir.partition("=")[2]: load_dir.partition("=")[2]
            for month_dir, load_dir, _ in markers
        }

    def finished_months(self) -> set[str]:
        """Return the months that have a completed load, including empty ones."""
        return set(self._current_loads())

    def load(self, df: DataFrame, months: Iterable[str] = ()) -> None:
        """Replace every month present in ``df``, and mark ``months`` complete even if empty."""
        load_numbers = [
            int(load_id.partition("-")[0]) for load_id in self._current_loads().values()
        ]
        load_id = f"{max(load_numbers, default=0) + 1:06d}-{uuid.uuid4().hex[:8]}"
        writer = df.withColumn("load", lit(load_id)).write.mode("append")
        writer.partitionBy(MONTH, "load").parquet(self._folder.path)
        written_dirs = self._folder.glob(f"{MONTH}=*/load={load_id}")
        for load_dir in {
            *written_dirs,
            *(f"{MONTH}={month}/load={load_id}" for month in months),
        }:
            self._folder.touch(f"{load_dir}/{COMPLETION_MARKER}")

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the given months (all by default) without scanning other partitions."""
        loads = self._current_loads()
        selected_months = loads.keys() if months is None else loads.keys() & set(months)
        if not selected_months:
            return empty_table(self._spark, self._schema)
        paths = [
            self._folder / f"{MONTH}={month}/load={loads[month]}"
            for month in selected_months
        ]
        reader = self._spark.read.schema(f"{self._schema}, load string")
        return reader.option("basePath", self._folder.path).parquet(*paths).drop("load")
