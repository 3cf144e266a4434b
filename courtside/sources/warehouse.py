"""The warehouse: six Parquet tables described by declared specs.

Parquet tables carry no keys, foreign keys or checks, so each table's spec
lists them and the loaders enforce them before writing (see
``courtside.operators.loading``).  A table is a list of data folders, named by the
warehouse's current state (see ``courtside.sources.manifest``).  Appending,
emptying, dropping and replacing tables all publish a new state, so any later run
can do them, several tables change at once, and readers see all of a change or
none of it.

The library never deletes data folders.  ``Warehouse.unused_folders`` lists those
that no state in use names any more, for the owner to remove.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.sources import manifest

STAT_COLUMNS = [
    ("fgm", "bigint"), ("fga", "bigint"), ("fg_pct", "decimal(5,3)"), ("fg3m", "bigint"), ("fg3a", "bigint"),
    ("fg3_pct", "decimal(5,3)"), ("ftm", "bigint"), ("fta", "bigint"), ("ft_pct", "decimal(5,3)"),
    ("oreb", "bigint"), ("dreb", "bigint"), ("reb", "bigint"), ("ast", "bigint"), ("tov", "bigint"),
    ("stl", "bigint"), ("blk", "bigint"), ("blka", "bigint"), ("pf", "bigint"), ("pfd", "bigint"), ("pts", "bigint"),
]
COUNTERS = [c for c, t in STAT_COLUMNS if t == "bigint"]


@dataclass
class TableSpec:
    """Columns (name, Spark type) in stored order, keys, references, lengths and checks.

    ``natural_key`` identifies a record (the primary key, or the unique key of
    a table with a surrogate id); ``surrogate`` names the generated id column.
    Foreign keys are (child columns, parent table, parent columns).  Checks
    are (name, SQL predicate); a null result passes.
    """

    name: str
    columns: list[tuple[str, str]]
    natural_key: list[str]
    surrogate: str | None = None
    foreign_keys: list[tuple[list[str], str, list[str]]] = field(default_factory=list)
    lengths: dict[str, int] = field(default_factory=dict)
    checks: list[tuple[str, str]] = field(default_factory=list)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in self.columns))


SPECS: dict[str, TableSpec] = {
    "team": TableSpec(
        "team",
        [("team_id", "bigint"), ("team_name", "string"), ("team_abbreviation", "string"), ("team_city", "string"),
         ("team_conference", "string"), ("team_division", "string"), ("team_code", "string"),
         ("team_slug", "string")],
        ["team_id"],
        lengths={"team_name": 100, "team_abbreviation": 10, "team_city": 50, "team_conference": 10,
                 "team_division": 20, "team_code": 50, "team_slug": 50}),
    "player": TableSpec(
        "player",
        [("player_id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("position", "string"),
         ("height", "string"), ("weight", "string"), ("country", "string"), ("from_year", "bigint")],
        ["player_id"],
        lengths={"first_name": 50, "last_name": 50, "position": 20, "height": 10, "weight": 10, "country": 50}),
    "draft": TableSpec(
        "draft",
        [("draft_id", "bigint"), ("player_id", "bigint"), ("draft_year", "bigint"), ("draft_round", "bigint"),
         ("draft_pick", "bigint"), ("team_id", "bigint")],
        ["player_id", "draft_year"], surrogate="draft_id",
        foreign_keys=[(["player_id"], "player", ["player_id"]), (["team_id"], "team", ["team_id"])]),
    "game": TableSpec(
        "game",
        [("game_id", "bigint"), ("game_date", "date"), ("season_year", "string"), ("minutes_played", "int"),
         ("home_team_id", "bigint"), ("away_team_id", "bigint"), ("home_score", "bigint"),
         ("away_score", "bigint"), ("overtime", "int"), ("neutral_site", "int")],
        ["game_id"],
        foreign_keys=[(["home_team_id"], "team", ["team_id"]), (["away_team_id"], "team", ["team_id"])],
        lengths={"season_year": 10},
        checks=[("home_score_nonneg", "home_score >= 0"), ("away_score_nonneg", "away_score >= 0"),
                ("overtime_nonneg", "overtime >= 0")]),
    "team_box_score": TableSpec(
        "team_box_score",
        [("team_box_id", "bigint"), ("game_id", "bigint"), ("team_id", "bigint"), ("is_home", "boolean"),
         ("win", "boolean"), *STAT_COLUMNS],
        ["game_id", "team_id"], surrogate="team_box_id",
        foreign_keys=[(["game_id"], "game", ["game_id"]), (["team_id"], "team", ["team_id"])],
        checks=[(f"{c}_nonneg", f"{c} >= 0") for c in COUNTERS]
        + [("fgm_le_fga", "fgm <= fga"), ("fg3m_le_fg3a", "fg3m <= fg3a"), ("ftm_le_fta", "ftm <= fta")]),
    "player_box_score": TableSpec(
        "player_box_score",
        [("player_box_id", "bigint"), ("game_id", "bigint"), ("player_id", "bigint"), ("team_id", "bigint"),
         ("min_played", "decimal(5,2)"), *STAT_COLUMNS, ("plus_minus", "bigint")],
        ["game_id", "player_id"], surrogate="player_box_id",
        foreign_keys=[(["game_id"], "game", ["game_id"]), (["player_id"], "player", ["player_id"]),
                      (["team_id"], "team", ["team_id"])]),
}

LOAD_ORDER = ["team", "player", "draft", "game", "team_box_score", "player_box_score"]


class ConcurrentChange(RuntimeError):
    """Another job changed a table that this change had read or written."""


class Warehouse:
    """The six tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._base: manifest.State | None = None  # set while a change is open
        self._tables: dict[str, list[str]] = {}
        self._used: set[str] = set()

    @contextmanager
    def change(self) -> Iterator[Warehouse]:
        """A warehouse to read and write as one change.

        It starts from the current state and sees its own writes; others see them
        all at once when the block ends, or never if it fails.  Raises
        ``ConcurrentChange`` if another job has meanwhile changed a table that the
        block read or wrote.  A change within a change belongs to the outer one.
        """
        if self._base is not None:
            yield self
            return
        draft = Warehouse(self.spark, self.root)
        draft._base = manifest.read_state(self.spark, self.root)
        draft._tables = dict(draft._base.tables)
        yield draft
        draft._publish()

    def _publish(self) -> None:
        base = self._base.tables
        changed = {name for name in {*base, *self._tables} if base.get(name) != self._tables.get(name)}
        while changed:
            now = manifest.read_state(self.spark, self.root)
            moved = sorted(name for name in self._used | changed
                           if now.tables.get(name) not in (base.get(name), self._tables.get(name)))
            if moved:
                raise ConcurrentChange(f"changed by another job: {', '.join(moved)}")
            tables = {name: folders for name, folders in now.tables.items() if name not in changed}
            tables |= {name: self._tables[name] for name in changed if name in self._tables}
            if manifest.publish(self.spark, self.root, manifest.State(now.number + 1, tables)):
                return

    def _folders(self, name: str) -> list[str] | None:
        """Data folders of a table in this change or in the current state; None if there is no such table."""
        if self._base is None:
            return manifest.read_state(self.spark, self.root).tables.get(name)
        self._used.add(name)
        return self._tables.get(name)

    def exists(self, name: str) -> bool:
        return self._folders(name) is not None

    def create_missing(self, names=None) -> list[str]:
        """Create every missing table (parents first), empty; return those created."""
        with self.change() as draft:
            made = [name for name in names or LOAD_ORDER if not draft.exists(name)]
            draft._tables |= {name: [] for name in made}
        return made

    def dependants(self, name: str) -> list[str]:
        """Tables whose foreign keys lead to ``name``, directly or through others, children last."""
        out: list[str] = []
        for child in LOAD_ORDER:
            if child in out or child == name:
                continue
            parents = {p for _, p, _ in SPECS[child].foreign_keys}
            if name in parents or parents & set(out):
                out.append(child)
        return out

    def drop(self, names) -> list[str]:
        """Drop tables, child first, with their refused rows; return those that existed.

        Refuses to leave a table without one that it refers to.
        """
        with self.change() as draft:
            order = [n for n in reversed(LOAD_ORDER) if n in set(names) and draft.exists(n)]
            for name in order:
                left = [child for child in self.dependants(name) if child not in order and draft.exists(child)]
                if left:
                    raise ValueError(f"{name} is referred to by {', '.join(left)}")
            for name in order:
                draft._tables.pop(name)
                draft._tables.pop(_quarantine(name), None)
        return order

    def truncate(self, name: str, cascade: bool = True) -> list[str]:
        """Empty a table and, with ``cascade``, every table that depends on it; returns them child first."""
        names = {name, *(self.dependants(name) if cascade else [])}
        return self.empty([n for n in reversed(LOAD_ORDER) if n in names])

    def empty(self, names: list[str]) -> list[str]:
        """Empty the named tables and forget their refused rows; their columns stay."""
        with self.change() as draft:
            for name in names:
                draft._used.add(name)
                draft._tables[name] = []
                draft._tables.pop(_quarantine(name), None)
        return names

    def read(self, name: str) -> DataFrame:
        spec, folders = SPECS[name], self._folders(name)
        if not folders:
            return self.spark.createDataFrame([], spec.schema())
        return self.spark.read.schema(spec.schema()).parquet(*[os.path.join(self.root, f) for f in folders])

    def _write(self, name: str, df: DataFrame) -> str:
        folder = os.path.join(name, uuid.uuid4().hex)
        df.write.parquet(os.path.join(self.root, folder))
        return folder

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows; they are all visible when the change is, and none if writing fails."""
        with self.change() as draft:
            stored = draft._folders(name) or []
            draft._tables[name] = [*stored, self._write(name, df.select(*SPECS[name].column_names))]

    def set_aside(self, name: str, refused: DataFrame) -> None:
        """Keep rows that a table refused, whole and with their problems."""
        with self.change() as draft:
            stored = draft._folders(_quarantine(name)) or []
            draft._tables[_quarantine(name)] = [*stored, self._write(_quarantine(name), refused)]

    def refused(self, name: str) -> DataFrame | None:
        """Rows set aside for a table, or None if there are none."""
        folders = self._folders(_quarantine(name))
        return self.spark.read.parquet(*[os.path.join(self.root, f) for f in folders]) if folders else None

    def unused_folders(self, states: int = 1, hours: float = 24) -> list[str]:
        """Data folders older than ``hours`` that none of the latest ``states`` states names.

        Their owner may remove them once no job reads an earlier state.  ``hours``
        must exceed the longest load, whose folders are not named yet.
        """
        used = {folder for number in manifest.state_numbers(self.spark, self.root)[-states:]
                for folders in manifest.read_state(self.spark, self.root, number).tables.values() for folder in folders}
        before = (time.time() - hours * 3600) * 1000
        found = [os.path.join(name, folder) for name in [*LOAD_ORDER, *map(_quarantine, LOAD_ORDER)]
                 for folder, modified in manifest.subfolders(self.spark, os.path.join(self.root, name)) if modified < before]
        return [os.path.join(self.root, folder) for folder in found if folder not in used]

    def sql(self, query: str, args: dict | None = None) -> DataFrame:
        """Run a SQL query over the six tables, registered as temporary views under their names.

        Values go in as named parameters (``:name`` in the text, ``args`` here),
        never pasted into the query.
        """
        for name in LOAD_ORDER:
            self.read(name).createOrReplaceTempView(name)
        return self.spark.sql(query, args=args or {})

    def row_counts(self) -> DataFrame:
        """(table_name, rows) for all six tables, sorted by name; a missing table counts 0."""
        parts = None
        for name in sorted(LOAD_ORDER):
            one = self.read(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
            parts = one if parts is None else parts.unionByName(one)
        return parts.orderBy("table_name")


def _quarantine(name: str) -> str:
    return f"quarantine/{name}"


def committed_versions(spark: SparkSession, base: str) -> list[tuple[int, str]]:
    """Number and path of every committed ``version=<n>`` folder under ``base``, oldest first."""
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(base)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    out = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append((int(name.removeprefix("version=")), status.getPath().toString()))
    return sorted(out)


def latest_version_path(spark: SparkSession, base: str, below: int | None = None) -> str | None:
    """Highest committed version folder under ``base`` (of those under ``below``), or None."""
    versions = [path for number, path in committed_versions(spark, base) if below is None or number < below]
    return versions[-1] if versions else None


def version_number(path: str | None) -> int:
    return -1 if path is None else int(os.path.basename(path).split("=", 1)[1])
