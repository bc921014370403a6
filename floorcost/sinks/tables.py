"""Parquet result tables that are fully overwritten or upserted by key."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floorcost import files
from floorcost.operators.joins import lookup_join
from floorcost.sinks.versions import Versions, version_number

MIN_BUCKETS = 16
LAYOUT_FILE = "_layout.json"


class SnapshotTable:
    """A table where each write is a full snapshot that replaces the previous one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = Versions(spark, path)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return self.versions.exists()

    def replace(self, df: DataFrame) -> None:
        with self.versions.write() as version_dir:
            df.write.parquet(version_dir)
        self._schema = df.schema

    def read(self) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(self.versions.current())


class KeyedTable:
    """A merge-on-read table with one row per key. Lookups and upserts touch only their keys' buckets.

    Rows are hash-bucketed by the first key column. The bucket count is fixed by the first
    write: one per shuffle partition, as for streaming state. An upsert writes only the changed
    rows as a delta, and reads merge the deltas with the base rows. A bucket is compacted once it
    has ``compact_after`` deltas. Key comparison is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = 24,
    ):
        self.spark = spark
        self.versions = Versions(spark, path)
        self.key = list(key)
        self.compact_after = compact_after

    def exists(self) -> bool:
        return self.versions.exists()

    def replace(self, df: DataFrame) -> None:
        num_buckets = max(
            MIN_BUCKETS, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        layout = {"columns": df.schema.toDDL(), "count": num_buckets, "buckets": {}}
        self._write(df.withColumn("_present", F.lit(True)), layout)

    def upsert(self, df: DataFrame, remove: DataFrame | None = None) -> DataFrame:
        """Atomically upsert ``df`` and delete the keys in ``remove`` that are not in ``df``.

        Returns the upserted rows, read back from the new files.
        """
        if not self.exists():
            self.replace(df)
            return self.read()
        layout = self._layout()
        delta_df = df.withColumn("_present", F.lit(True))
        if remove is not None:
            tombstones = remove.select(*self.key, F.lit(False).alias("_present"))
            delta_df = delta_df.unionByName(tombstones, allowMissingColumns=True)
        written_df = self._files(layout, self._write(delta_df, layout, "changes"))

        to_compact = [
            name
            for name, paths in layout["buckets"].items()
            if len(paths) > self.compact_after
        ]
        if to_compact:
            compacted_df = self._merge(
                layout, [layout["buckets"].pop(name) for name in to_compact]
            )
            self._write(compacted_df.withColumn("_present", F.lit(True)), layout)
        return written_df.filter("_present").drop("_present", "_sequence")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return all rows, or those matching ``only``, a DataFrame of the leading key columns."""
        layout = self._layout()
        if only is None:
            return self._merge(layout, list(layout["buckets"].values()))
        bucket_ids = only.select(self._bucket(layout)).distinct().collect()
        buckets = (
            layout["buckets"].get(f"bucket={bucket_id}") for (bucket_id,) in bucket_ids
        )
        return self._merge(layout, list(filter(None, buckets)), only)

    def superseded(self) -> list[str]:
        """Return the version directories that are no longer referenced by any bucket."""
        referenced = {
            posixpath.dirname(p)
            for paths in self._layout()["buckets"].values()
            for p in paths
        }
        return [
            path
            for path in self.versions.superseded()
            if posixpath.basename(path) not in referenced
        ]

    def expose(self, view_name: str) -> None:
        """Compact the table and create or replace a catalog view over the resulting snapshot."""
        self.replace(self.read())
        escaped_path = self.versions.current().replace("`", "``")
        query = f"SELECT * EXCEPT (_present, _sequence, bucket) FROM parquet.`{escaped_path}`"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")

    def _layout(self) -> dict:
        """Load the ``columns``, the bucket ``count`` and each bucket's directories, oldest first."""
        return json.loads(
            files.read_text(self.spark, f"{self.versions.current()}/{LAYOUT_FILE}")
        )

    def _bucket(self, layout: dict) -> Column:
        return F.pmod(F.xxhash64(self.key[0]), F.lit(layout["count"]))

    def _write(self, df: DataFrame, layout: dict, tag: str = "") -> list[str]:
        """Commit ``df`` as a new version, add its bucket paths to ``layout``, and return them."""
        with self.versions.write(tag) as version_dir:
            metadata = {
                "_sequence": F.lit(version_number(version_dir)),
                "bucket": self._bucket(layout),
            }
            bucketed_df = df.withColumns(metadata).hint("rebalance", "bucket")
            bucketed_df.write.partitionBy("bucket").parquet(version_dir)
            bucket_paths = []
            for name in map(
                posixpath.basename, files.glob(self.spark, version_dir, "bucket=*")
            ):
                bucket_paths.append(f"{posixpath.basename(version_dir)}/{name}")
                layout["buckets"].setdefault(name, []).append(bucket_paths[-1])
            files.write_text(
                self.spark, f"{version_dir}/{LAYOUT_FILE}", json.dumps(layout)
            )
        return bucket_paths

    def _files(self, layout: dict, bucket_paths: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{layout['columns']}, _present boolean, _sequence int"
        )
        return reader.parquet(
            *(f"{self.versions.path}/{path}" for path in bucket_paths)
        )

    def _merge(
        self, layout: dict, buckets: list[list[str]], only: DataFrame | None = None
    ) -> DataFrame:
        def read_matching_rows(bucket_paths: Iterable[str]) -> DataFrame:
            df = self._files(layout, bucket_paths)
            return (
                df
                if only is None
                else lookup_join(df, only, only.columns, "semi", True)
            )

        base_df = read_matching_rows(paths[0] for paths in buckets).filter("_present")
        base_df = base_df.drop("_present", "_sequence")
        if all(len(paths) == 1 for paths in buckets):
            return base_df
        delta_df = read_matching_rows(path for paths in buckets for path in paths[1:])
        value_columns = [name for name in base_df.columns if name not in self.key]
        latest = F.max_by(
            F.struct("_present", *value_columns), F.struct("_sequence", "_present")
        )
        changed_df = (
            delta_df.groupBy(*self.key)
            .agg(latest.alias("_newest"))
            .filter("_newest._present")
            .select(*self.key, *(f"_newest.{name}" for name in value_columns))
        )
        unchanged_df = lookup_join(
            base_df, delta_df.select(*self.key), self.key, "anti", nulls_match=True
        )
        return unchanged_df.unionByName(changed_df)
