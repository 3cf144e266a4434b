"""Preparing extract batches for the warehouse and loading them all-or-nothing.

A batch is prepared lazily from the extracts, then validated in full before
anything is written: declared types and lengths, keys (repeated in the batch
or already stored, null key parts), references to parent tables and value
checks.  Only a clean batch gets surrogate ids and is appended.  Outcomes:

* ``loaded``  -- written, with the row count;
* ``skipped`` -- a key was repeated or already stored; nothing written, the run goes on;
* ``failed``  -- any other violation; nothing written, the run stops.

The validation queries all read one persisted copy of the batch, so the
extracts are scanned once per table load.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from courtside.functions.columns import key_text, lower_names
from courtside.operators import games as G
from courtside.operators.current import latest_per_key
from courtside.operators.ordering import with_row_number
from courtside.sources.warehouse import SPECS, STAT_COLUMNS, ConcurrentChange, TableSpec, Warehouse

log = logging.getLogger(__name__)

# ----------------------------------------------------------------- prepare


def prepare_team(team_info: DataFrame) -> DataFrame:
    """Distinct team rows, one per TEAM_ID, names lower-cased."""
    cols = ["TEAM_ID", "TEAM_NAME", "TEAM_ABBREVIATION", "TEAM_CITY", "TEAM_CONFERENCE", "TEAM_DIVISION",
            "TEAM_CODE", "TEAM_SLUG"]
    return lower_names(team_info.select(*cols).dropDuplicates(["TEAM_ID"]))


def _year_window(col: Column, start_year: int | None, end_year: int | None) -> Column:
    """start_year < year < end_year, both strict, either optional; a null year fails."""
    cond = col.isNotNull()
    if start_year is not None:
        cond = cond & (col > F.lit(int(start_year)))
    if end_year is not None:
        cond = cond & (col < F.lit(int(end_year)))
    return cond


def prepare_player(players: DataFrame, start_year: int | None = 2000, end_year: int | None = None) -> DataFrame:
    return players.where(_year_window(F.col("FROM_YEAR"), start_year, end_year)).select(
        F.col("PERSON_ID").alias("player_id"), F.col("PLAYER_FIRST_NAME").alias("first_name"),
        F.col("PLAYER_LAST_NAME").alias("last_name"), F.col("POSITION").alias("position"),
        F.col("HEIGHT").alias("height"), F.col("WEIGHT").alias("weight"), F.col("COUNTRY").alias("country"),
        F.col("FROM_YEAR").cast("bigint").alias("from_year"))


def prepare_draft(players: DataFrame, start_year: int | None = 2000, end_year: int | None = None) -> DataFrame:
    """Draft rows of the player file; team_id is the player's listed team, not necessarily the drafting one."""
    return players.where(_year_window(F.col("DRAFT_YEAR"), start_year, end_year)).select(
        F.col("PERSON_ID").alias("player_id"), F.col("DRAFT_YEAR").cast("bigint").alias("draft_year"),
        F.col("DRAFT_ROUND").cast("bigint").alias("draft_round"),
        F.col("DRAFT_NUMBER").cast("bigint").alias("draft_pick"), F.col("TEAM_ID").alias("team_id"))


def _stats(pct_round: bool = True) -> list[Column]:
    out = []
    for name, typ in STAT_COLUMNS:
        c = F.col(name.upper())
        out.append((F.round(c, 3).try_cast(typ) if pct_round else c.cast("double")).alias(name)
                   if typ.startswith("decimal") else c.cast(typ).alias(name))
    return out


def prepare_game(team_logs: DataFrame) -> DataFrame:
    """One game row per home/away pair after current-row selection and the neutral-site repair."""
    return G.game_rows(G.repaired_team_rows(team_logs))


def prepare_team_box_score(team_logs: DataFrame, raw: bool = False) -> DataFrame:
    """One row per current (game, team); neutral games keep is_home false on both sides.

    ``raw`` keeps percentages unrounded (for type checks).
    """
    cur = latest_per_key(team_logs, ["GAME_ID", "TEAM_ID"])
    return cur.select(F.col("GAME_ID").cast("bigint").alias("game_id"), F.col("TEAM_ID").alias("team_id"),
                      F.col("MATCHUP").rlike("vs.").alias("is_home"),
                      F.col("WL").eqNullSafe("W").alias("win"), *_stats(not raw))


def prepare_player_box_score(player_logs: DataFrame, raw: bool = False, keep_pull: bool = False,
                             keep_season: bool = False) -> DataFrame:
    """One row per current (game, player).

    ``raw`` keeps minutes and percentages unrounded (for type checks);
    ``keep_pull`` adds the row's ``pulled_at`` so later merges can let the
    newest pull win; ``keep_season`` adds the row's ``season`` for partitioning.
    """
    cur = latest_per_key(player_logs, ["GAME_ID", "PLAYER_ID"])
    minutes = F.col("MIN").cast("double") if raw else F.bround(F.col("MIN"), 2).try_cast("decimal(5,2)")
    extra = [F.col("PULLED_AT").alias("pulled_at")] if keep_pull else []
    extra += [F.col("SEASON_YEAR").alias("season")] if keep_season else []
    return cur.select(F.col("GAME_ID").cast("bigint").alias("game_id"), F.col("PLAYER_ID").alias("player_id"),
                      F.col("TEAM_ID").alias("team_id"), minutes.alias("min_played"), *_stats(not raw),
                      F.col("PLUS_MINUS").cast("bigint").alias("plus_minus"), *extra)


def with_surrogate(batch: DataFrame, spec: TableSpec, stored_max: int = 0) -> DataFrame:
    """Ids stored_max + 1 .. stored_max + n in natural-key order (the same on every rerun)."""
    if spec.surrogate is None:
        return batch.select(*spec.column_names)
    ranked = with_row_number(batch, spec.natural_key, name=spec.surrogate, start=int(stored_max) + 1)
    return ranked.select(*spec.column_names)


# ---------------------------------------------------------------- validate

#: Decimal places of each declared type, and the magnitude that no longer fits.
DECIMAL_LIMITS = {"decimal(5,3)": (3, 100.0), "decimal(5,2)": (2, 1000.0)}


def type_violations(batch: DataFrame, spec: TableSpec, table_label: str | None = None) -> DataFrame:
    """(table_name, column_name, key_value, value, problem) for values that do not fit the declared types.

    Text longer than its declared length (in characters) is 'too_long'; a
    decimal whose magnitude needs more integer digits than declared is
    'overflow'.  Nulls never offend.  One scan; offending cells are exploded.
    """
    key = key_text(*spec.natural_key)
    cells = []
    for name, limit in spec.lengths.items():
        c = F.col(name)
        cells.append(F.when(F.length(c) > limit, F.struct(F.lit(name).alias("column_name"),
                                                           c.cast("string").alias("value"),
                                                           F.lit("too_long").alias("problem"))))
    for name, typ in spec.columns:
        if typ in DECIMAL_LIMITS:
            places, limit = DECIMAL_LIMITS[typ]
            cells.append(F.when(F.abs(F.round(F.col(name).cast("double"), places)) >= limit, F.struct(
                F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"),
                F.lit("overflow").alias("problem"))))
    if not cells:
        return batch.sparkSession.createDataFrame(
            [], "table_name string, column_name string, key_value string, value string, problem string")
    arr = F.filter(F.array(*cells), lambda s: s.isNotNull())
    return batch.select(key.alias("key_value"), F.explode(arr).alias("v")).select(
        F.lit(table_label or spec.name).alias("table_name"), "v.column_name", "key_value", "v.value", "v.problem")


def key_conflicts(batch: DataFrame, spec: TableSpec, stored: DataFrame) -> tuple[int, int, int]:
    """(keys repeated in the batch, keys already stored, rows with a null key part)."""
    keys = spec.natural_key
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    k_only = batch.select(*keys)
    nulls = k_only.where(null_part).count()
    repeated = (k_only.where(~null_part).groupBy(*keys).count().where(F.col("count") > 1).count())
    stored_hits = k_only.where(~null_part).join(stored.select(*keys), keys, "left_semi").count()
    return repeated, stored_hits, nulls


def reference_misses(batch: DataFrame, spec: TableSpec, wh: Warehouse, pending: dict | None = None) -> int:
    """Rows whose non-null foreign key has no parent row (stored, or in ``pending`` parent batches)."""
    total = 0
    for child_cols, parent, parent_cols in spec.foreign_keys:
        present = F.lit(True)
        for c in child_cols:
            present = present & F.col(c).isNotNull()
        parents = wh.read(parent).select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)])
        if pending and parent in pending:
            parents = parents.unionByName(pending[parent].select(
                *[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)]))
        total += batch.where(present).select(*child_cols).join(parents.distinct(), child_cols, "left_anti").count()
    return total


def check_failures(batch: DataFrame, spec: TableSpec) -> int:
    if not spec.checks:
        return 0
    broken = F.lit(False)
    for _, expr in spec.checks:
        broken = broken | F.coalesce(~F.expr(expr), F.lit(False))
    return batch.where(broken).count()


@dataclass
class LoadResult:
    table_name: str
    rows: int
    status: str
    detail: str = ""


def guarded_append(wh: Warehouse, name: str, batch: DataFrame, extra_failures: int = 0,
                   raw: DataFrame | None = None) -> LoadResult:
    """Validate the whole batch, then append it with surrogate ids, or write nothing.

    ``extra_failures`` lets a caller add violations found by its own checks
    (such as the one-home-per-game rule) to the decision.  ``raw`` is the
    batch before rounding to declared decimals, on which types are checked.

    Validation and append are one change of the warehouse.  If another job has
    meanwhile changed this table or one that it refers to, the batch is validated
    again on what is stored now; so of two loads of one batch at once, one is skipped.
    """
    data = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while True:
            try:
                with wh.change() as draft:
                    return _validated_append(draft, SPECS[name], data, extra_failures, raw)
            except ConcurrentChange as change:
                log.info("%s: validated again, %s", name, change)
    finally:
        data.unpersist()


def _validated_append(wh: Warehouse, spec: TableSpec, data: DataFrame, extra_failures: int,
                      raw: DataFrame | None) -> LoadResult:
    wh.create_missing([spec.name, *(parent for _, parent, _ in spec.foreign_keys)])
    typed = raw if raw is not None else data
    if spec.surrogate is not None:
        typed = typed.withColumn(spec.surrogate, F.lit(None).cast("bigint"))
    bad_types = type_violations(typed, spec).count()
    repeated, stored_hits, null_keys = key_conflicts(data, spec, wh.read(spec.name))
    bad_refs = reference_misses(data, spec, wh)
    bad_checks = check_failures(data, spec)
    other = bad_types + null_keys + bad_refs + bad_checks + extra_failures
    detail = (f"types={bad_types} repeated={repeated} stored={stored_hits} null_keys={null_keys} "
              f"references={bad_refs} checks={bad_checks} other={extra_failures}")
    if other:
        return LoadResult(spec.name, 0, "failed", detail)
    if repeated or stored_hits:
        return LoadResult(spec.name, 0, "skipped", detail)
    stored_max = 0
    if spec.surrogate is not None:
        stored_max = int(wh.read(spec.name).agg(F.max(spec.surrogate)).first()[0] or 0)
    obs = Observation(f"load_{spec.name}")
    wh.append(spec.name, with_surrogate(data, spec, stored_max).observe(obs, F.count(F.lit(1)).alias("rows")))
    return LoadResult(spec.name, int(obs.get["rows"]), "loaded", detail)
