"""Line deduplication with a levelled index of line hashes, in DataFrame functions only.

The index is a set of runs: tables of line hashes with the document that owns
the line, bucketed and sorted by hash.  Documents arrive in batches.  Each batch
reduces its lines to one row per hash, merge-anti-joins that with the runs, and
adds what is new as a run of its own.  When ``FANOUT`` runs of one level have
gathered, they are merged into one of the next level, so a batch meets a number
of runs that grows with the logarithm of the number of batches, and every hash is
rewritten once per level.

A line belongs to the first batch that holds it, and there to the smallest
``doc_id``; all other documents lose it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import read_table
from courtside.session import run_dir, saved

MIN_CHARS = 10
#: Batches into which a whole table is cut, and runs of a level that are merged into one.
BATCHES = 8
FANOUT = 4

_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """What makes lines equal: no white space at the ends, A-Z in lower case, other letters as they are."""
    plain = F.octet_length(line) == F.char_length(line)  # without other letters, lower() is the same and faster
    return F.btrim(F.when(plain, F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER)), F.lit(_SPACE))


def hashed_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, row, at, h1, h2`` of every line whose key has at least ``min_chars`` code points.

    ``row`` tells texts with one ``doc_id`` apart, ``at`` is the line's place in its text.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("row"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    keys = lines.select("doc_id", "row", "at", line_key(F.col("line")).alias("key"))
    return keys.where(F.char_length("key") >= min_chars).select(
        "doc_id", "row", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


@dataclass
class LineIndex:
    """Levelled runs of line hashes below a folder of their own in the shared folder.

    ``levels[k]`` lists the runs of level ``k``.  Runs are never changed; a merged
    run replaces its parts in the list.
    """

    spark: SparkSession
    buckets: int
    fanout: int = FANOUT
    levels: list[list[str]] = field(default_factory=list)

    def run(self, path: str, sorted_by_hash: bool = True) -> DataFrame:
        """One run; as a bucketed table, or as plain files that a join deals out anew and so can split."""
        if not sorted_by_hash:
            return self.spark.read.schema("h1 long, h2 long, owner long").parquet(path)
        name = f"line_run_{uuid.uuid4().hex}"
        self.spark.sql(f"CREATE TABLE {name} (h1 LONG, h2 LONG, owner LONG) USING parquet "
                       f"CLUSTERED BY (h1, h2) SORTED BY (h1, h2) INTO {self.buckets} BUCKETS LOCATION '{path}'")
        table = self.spark.table(name)
        table.schema  # resolved: the files and their layout are known, the catalog entry can go
        self.spark.sql(f"DROP TABLE {name}")
        return table

    def _write(self, rows: DataFrame) -> str:
        path, name = run_dir(self.spark, "line-run"), f"line_run_{uuid.uuid4().hex}"
        (rows.select(*_HASH, "owner").repartition(self.buckets, *_HASH)
         .write.bucketBy(self.buckets, *_HASH).sortBy(*_HASH).option("path", path).saveAsTable(name))
        self.spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
        return path

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``hashed_lines``: hashes that no run holds, with the smallest ``doc_id`` of the batch."""
        fresh = lines.groupBy(*_HASH).agg(F.min("doc_id").alias("owner"))
        for path in self.paths():
            fresh = fresh.join(self.run(path), _HASH, "left_anti")
        self._push(0, self._write(fresh))

    def _push(self, level: int, path: str) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            merged = self._write(reduce(DataFrame.unionAll, [self.run(p) for p in self.levels[level]]))
            self.levels[level] = []
            self._push(level + 1, merged)

    def paths(self) -> list[str]:
        return [path for level in self.levels for path in level]

    def owners(self) -> DataFrame:
        """``h1, h2, owner`` of every line hash seen so far; each hash is in one run only."""
        return reduce(DataFrame.unionAll, [self.run(path, sorted_by_hash=False) for path in self.paths()])


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the places in ``dropped`` (distinct, from 0), in one pass over both."""
    cuts = F.concat(F.array(F.lit(-1)), F.array_sort(dropped), F.array(F.size(lines)))
    # the pair is built once; the slices between the cuts only refer to it
    pair = F.array(F.struct(lines.alias("lines"), cuts.alias("cuts")))
    parts = F.transform(pair, lambda p: F.flatten(F.transform(
        F.sequence(F.lit(0), F.size(p["cuts"]) - 2),
        lambda k: F.slice(p["lines"], p["cuts"][k] + 2, p["cuts"][k + 1] - p["cuts"][k] - 1))))
    return parts[0]


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, batches: int = BATCHES) -> DataFrame:
    """Every text without the lines that belong to another document.

    ``docs`` has ``doc_id`` (integer) and ``text``.  Returns per input row:
    ``doc_id``; ``text``, the lines left, joined by ``\\n``; ``n_lines`` before and
    ``n_dropped``.  Lines whose key (see ``line_key``) is shorter than
    ``min_chars`` code points always stay, as do lines repeated within their one
    document.  A null or empty text is one empty line.  Rows with one ``doc_id``
    are one document; rows without are one more, the last of all.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    last = F.lit((1 << 63) - 1)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lines = hashed_lines(docs, min_chars).withColumn("doc_id", F.coalesce("doc_id", last))
    edges = docs.agg(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)])).first()[0] or []
    batch = sum((F.col("doc_id") > edge).cast("int") for edge in sorted(set(edges))) if edges else F.lit(0)
    path = run_dir(spark, "lines")
    lines.withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    lines = spark.read.schema("doc_id long, row long, at int, h1 long, h2 long, batch int").parquet(path)

    index = LineIndex(spark, int(spark.conf.get("spark.sql.shuffle.partitions")))
    for number in range(len(set(edges)) + 1):  # in the order of doc_id, so the first batch holds the smallest
        index.add(lines.where(F.col("batch") == number))

    owned = lines.join(index.owners(), _HASH).where("doc_id <> owner")
    dropped = owned.groupBy("doc_id", "row").agg(F.collect_set("at").alias("dropped"))
    dropped = saved(dropped.select(F.nullif("doc_id", last).alias("id"), "row", "dropped"), "lines-dropped")
    docs = docs.withColumn("row", F.xxhash64("text"))
    joined = docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["id"]) & (docs["row"] == dropped["row"]), "left")
    split = F.split("text", "\n")
    return joined.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(_without(split, F.col("dropped")), "\n"))
        .alias("text"),
        F.size(split).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line deduplication leaves of the ``documents`` table: line counts and a digest of each text left."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
