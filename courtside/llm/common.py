"""Helpers shared by the text operators: tables, text buffers inside tasks, link components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import saved

CHUNK_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as ``(first row, end row, UTF-8 bytes, offsets)``.

    A run holds about ``limit`` bytes, or one text that is longer.  Null texts are empty.
    """
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every linked id: ``(id, component)``, the component being its smallest id.

    ``links`` holds one row per link between two long ids; repeats, either
    direction and links of an id to itself are fine.  Each round points every
    id's larger neighbours, then its smaller ones, at the smallest id around
    it, until only stars are left (a logarithmic number of rounds).  The number
    of links never grows.  Each round's smallest ids are written before they meet
    the links, so that adaptive execution can split an id with very many links.
    """
    links = (links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .where("hi <> lo").distinct())
    links, before = saved(links, "links"), None
    while (now := _checksum(links)) != before:
        before = now
        both = links.unionAll(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = saved(both.groupBy("hi").agg(F.least("hi", F.min("lo")).alias("root")), "least")
        large = (both.join(least, "hi").where("lo > hi")
                 .select(F.col("lo").alias("hi"), F.col("root").alias("lo")).where("hi <> lo").distinct())
        large = saved(large, "links")
        least = saved(large.groupBy("hi").agg(F.min("lo").alias("root")), "least")
        small = large.join(least, "hi").select(
            F.explode(F.array(F.struct("hi", F.col("root").alias("lo")),
                              F.struct(F.col("lo").alias("hi"), F.col("root").alias("lo")))).alias("e"))
        links = saved(small.select("e.hi", "e.lo").where("hi <> lo").distinct(), "links")
    return links.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionAll(
        links.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct())


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.min("hi")).first())
