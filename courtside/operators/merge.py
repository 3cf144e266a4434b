"""Latest-wins merges into versioned Parquet tables.

A merged table lives under a base folder as ``version=<n>`` folders; each
merge writes the complete merged table as the next version, and readers take
the highest committed version (one with Spark's ``_SUCCESS`` marker), so a
reader sees the old table or the new one, never a mix.  Per key the row with
the latest order value wins; exact repeats collapse; keys absent from the
batch keep their stored row.  Merging the same batch again gives the same
table, which is what makes streaming micro-batches safe to replay.

Both sides are shuffled on the key once and ranked after it.  Old versions are left in place for the
owner of the base folder to expire.
"""

from __future__ import annotations

import math
import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.current import latest_per_key
from courtside.sources.warehouse import committed_versions, latest_version_path, version_number


#: Rows that a task of a merge sorts, about: a log's row takes half a kilobyte.
TASK_ROWS = 1_000_000


def read_current(spark: SparkSession, base: str, schema=None) -> DataFrame | None:
    path = latest_version_path(spark, base)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def merge_latest(stored: DataFrame | None, batch: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Union of stored and batch rows reduced to the latest row per key.

    Rows are dealt out by key before any sorting, to more tasks the more rows there are,
    so neither large files nor few shuffle partitions make large sorts.
    """
    both = batch if stored is None else stored.unionByName(batch.select(*stored.columns))
    rows = batch.count() + (0 if stored is None else stored.count())
    tasks = max(both.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))
    return latest_per_key(both.repartition(tasks, *keys), keys, order_col)


def upsert_version(spark: SparkSession, base: str, batch: DataFrame, keys: list[str], order_col: str,
                   version: int | None = None, partition_by: list[str] | None = None) -> str:
    """Merge ``batch`` into the current table and commit the result as a new version; returns its path.

    With ``version`` given (a streaming batch id), the merge reads the latest
    version below it and overwrites that version, so replaying a batch
    repeats the same write.
    """
    prev = latest_version_path(spark, base, version)
    stored = None if prev is None else spark.read.parquet(prev)
    merged = merge_latest(stored, batch, keys, order_col)
    v = version if version is not None else version_number(prev) + 1
    path = os.path.join(base, f"version={v}")
    writer = merged.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _part_folders(spark: SparkSession, version_path: str) -> dict[str, str]:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(version_path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return {st.getPath().getName().split("=", 1)[1]: st.getPath().toString()
            for st in fs.listStatus(hpath) if st.isDirectory() and st.getPath().getName().startswith("_part=")}


def current_partitions(spark: SparkSession, base: str, below: int | None = None) -> dict[str, str]:
    """Folder of the latest committed copy of every partition (versions < ``below`` when given)."""
    latest: dict[str, str] = {}
    for v, path in committed_versions(spark, base):
        if below is not None and v >= below:
            continue
        latest.update(_part_folders(spark, path))
    return latest


def read_partitioned(spark: SparkSession, base: str, schema=None, below: int | None = None) -> DataFrame | None:
    """The current table: each partition's latest committed copy, read together."""
    paths = sorted(current_partitions(spark, base, below).values())
    if not paths:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def part_label(part_col: str, key: str, buckets: int) -> Column:
    """Partition of a row: its ``part_col``, cut into ``buckets`` by a hash of ``key`` if there are several."""
    part = F.col(part_col).cast("string")
    return part if buckets == 1 else F.concat(part, F.lit("."), F.pmod(F.xxhash64(key), F.lit(buckets)), F.lit(f"of{buckets}"))


def write_parts(rows: DataFrame, part: Column, path: str) -> None:
    """Write rows by partition; large partitions get several tasks, small ones share them."""
    (rows.withColumn("_part", part).hint("rebalance", "_part")
         .write.mode("overwrite").partitionBy("_part").parquet(path))


def touched_folders(prior: dict[str, str], labels: list[str], buckets: int) -> list[str]:
    """Current folders of the partitions to rewrite; an error if the table was cut into other buckets."""
    cut = re.compile(r"\.\d+of(\d+)$")
    other = [label for label in prior if int((cut.search(label) or ("", 1))[1]) != buckets]
    if other:
        raise ValueError(f"the stored table has other buckets than {buckets} per partition: {other[0]}")
    return [prior[label] for label in labels if label in prior]


def upsert_partitioned(spark: SparkSession, base: str, batch: DataFrame, keys: list[str], order_col: str,
                       part_col: str, version: int | None = None, buckets: int = 1) -> int:
    """Latest-wins merge that rewrites only the partitions the batch touches.

    Every key must lie in one partition (a game lies in one season).  With several
    ``buckets``, a partition is cut up by a hash of the first key, so a batch that
    touches one game rewrites one bucket of its season.  The touched partitions' current copies are merged with the batch and written,
    in one job, as ``version=<v>/_part=<value>``; untouched partitions keep
    their earlier copies.  Readers take each partition's highest committed
    copy, so they see the table before or after the merge.  Replaying a
    version rewrites it from the versions below it.  Returns the version written.
    """
    batch = batch.persist()
    label = part_label(part_col, keys[0], buckets)
    touched = sorted(str(r[0]) for r in batch.select(label).distinct().collect())
    prior = current_partitions(spark, base, version)
    if version is None:
        done = committed_versions(spark, base)
        version = (done[-1][0] + 1) if done else 0
    olds = touched_folders(prior, touched, buckets)
    stored = spark.read.parquet(*olds) if olds else None
    merged = merge_latest(stored, batch.select(*(stored.columns if stored is not None else batch.columns)),
                          keys, order_col)
    write_parts(merged, label, os.path.join(base, f"version={version}"))
    batch.unpersist()
    return version
