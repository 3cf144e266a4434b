"""Warehouse jobs: prepare the six tables from the extracts, load them
all-or-nothing parents first, and report on keys, references and types.

Each ``load_<table>`` function loads and returns that table's batch;
``load_all`` loads them all into a warehouse folder and reports one outcome
per table.  Run as a module to load from the command line:

    python -m courtside.plans.warehouse <extract_dir> <warehouse_dir> [target] [start_year] [end_year]

The process exits with status 1 when a table failed.  To empty a stored warehouse,
or to drop its tables and create them again:

    python -m courtside.plans.warehouse truncate|reset <folder of the environments> [prod|test]
"""

from __future__ import annotations

import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import games as G
from courtside.operators import loading as LD
from courtside.operators import quality as Q
from courtside.operators import quarantine as QU
from courtside.operators.merge import read_partitioned, upsert_partitioned
from courtside.session import run_dir, saved
from courtside.sources.extracts import NATURAL_KEYS, conform, read_extract
from courtside.sources.warehouse import LOAD_ORDER, SPECS, Warehouse

log = logging.getLogger(__name__)


def _x(spark, data_dir, name):
    return read_extract(spark, data_dir, name)


class LoadFailed(RuntimeError):
    """A batch broke a rule of its table, and nothing was written."""


def _load(spark: SparkSession, data_dir: str, name: str, warehouse: Warehouse | None, strict: bool,
          start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """Prepare a table's batch, append it to the warehouse or write nothing, log the outcome, return the batch."""
    make, make_raw = _batches(spark, data_dir, start_year, end_year)[name]
    return _append(saved(make(), f"{name}-batch"), name, warehouse, strict, make_raw() if make_raw else None)


def _append(batch: DataFrame, name: str, warehouse: Warehouse | None, strict: bool,
            raw: DataFrame | None = None) -> DataFrame:
    result = LD.guarded_append(warehouse or _fresh_warehouse(batch.sparkSession), name, batch, raw=raw)
    log.log(logging.ERROR if result.status == "failed" else logging.INFO,
            "%s: %s %d (%s)", name, result.status, result.rows, result.detail)
    if strict and result.status == "failed":
        raise LoadFailed(f"{name}: {result.detail}")
    return LD.with_surrogate(batch, SPECS[name])


def load_team(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, strict: bool = False) -> DataFrame:
    """Load distinct team rows with lower-cased names.

    Like every ``load_<table>``: the batch goes to ``warehouse`` (by default a new,
    empty one) if all of it keeps the table's rules.  If not, nothing is written;
    then ``strict`` raises ``LoadFailed``, else the batch is returned all the same.
    """
    return _load(spark, data_dir, "team", warehouse, strict)


def load_player(spark: SparkSession, data_dir: str, start_year: int | None = 2000, end_year: int | None = None,
                warehouse: Warehouse | None = None, strict: bool = False) -> DataFrame:
    """Load players with start_year < FROM_YEAR < end_year."""
    return _load(spark, data_dir, "player", warehouse, strict, start_year, end_year)


def load_draft(spark: SparkSession, data_dir: str, start_year: int | None = 2000, end_year: int | None = None,
               warehouse: Warehouse | None = None, strict: bool = False) -> DataFrame:
    """Load draft records with start_year < DRAFT_YEAR < end_year."""
    return _load(spark, data_dir, "draft", warehouse, strict, start_year, end_year)


def load_game(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, strict: bool = False) -> DataFrame:
    """Load one row per home/away pair after the neutral-site repair.

    A game without exactly one home row after the repair is an error, and nothing is written.
    """
    repaired = G.repaired_team_rows(_x(spark, data_dir, "team_game_logs"))
    batch = saved(G.game_rows(G.enforce_one_home(repaired)), "game-batch")
    sites = batch.agg(F.count("*").alias("games"), F.sum("neutral_site").alias("neutral")).first()
    log.info("games=%d neutral_site_games=%d", sites["games"], sites["neutral"] or 0)
    return _append(batch, "game", warehouse, strict)


def load_team_box_score(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                        strict: bool = False) -> DataFrame:
    """Load one row per current (game, team)."""
    return _load(spark, data_dir, "team_box_score", warehouse, strict)


def load_player_box_score(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                          strict: bool = False) -> DataFrame:
    """Load one row per current (game, player)."""
    return _load(spark, data_dir, "player_box_score", warehouse, strict)


def _batches(spark, data_dir, start_year, end_year) -> dict:
    """(prepared batch, raw batch for type checks) per table, all lazy."""
    players = _x(spark, data_dir, "player_index")
    team_logs = _x(spark, data_dir, "team_game_logs")
    player_logs = _x(spark, data_dir, "player_game_logs")
    return {
        "team": (lambda: LD.prepare_team(_x(spark, data_dir, "team_info")), None),
        "player": (lambda: LD.prepare_player(players, start_year, end_year), None),
        "draft": (lambda: LD.prepare_draft(players, start_year, end_year), None),
        "game": (lambda: LD.prepare_game(team_logs), None),
        "team_box_score": (lambda: LD.prepare_team_box_score(team_logs),
                           lambda: LD.prepare_team_box_score(team_logs, raw=True)),
        "player_box_score": (lambda: LD.prepare_player_box_score(player_logs),
                             lambda: LD.prepare_player_box_score(player_logs, raw=True)),
    }


def run_load_all(spark: SparkSession, data_dir: str, wh: Warehouse, target: str = "all",
                 start_year: int | None = 2000, end_year: int | None = None) -> list[LD.LoadResult]:
    """Load the targeted tables parents first; stop after a failure."""
    names = LOAD_ORDER if target == "all" else [target]
    if target != "all" and target not in SPECS:
        raise ValueError(f"unknown table {target!r}")
    wh.create_missing()
    batches = _batches(spark, data_dir, start_year, end_year)
    results, stopped = [], False
    for name in names:
        if stopped:
            results.append(LD.LoadResult(name, 0, "not_run"))
            continue
        make, make_raw = batches[name]
        extra = 0
        if name == "game":
            repaired = G.repaired_team_rows(_x(spark, data_dir, "team_game_logs"))
            check = G.check_one_home(repaired, raise_on_error=False)
            log.info("games=%d neutral_site_games=%d games_without_one_home=%d",
                     check.games, check.neutral_games, check.bad_games)
            extra = check.bad_games
        res = LD.guarded_append(wh, name, make(), extra_failures=extra,
                                raw=make_raw() if make_raw else None)
        log.info("%s: %s %d (%s)", name, res.status, res.rows, res.detail)
        results.append(res)
        stopped = res.status == "failed"
    return results


def _fresh_warehouse(spark) -> Warehouse:
    return Warehouse(spark, run_dir(spark, "warehouse"))


def load_all(spark: SparkSession, data_dir: str, target: str = "all", start_year: int | None = 2000,
             end_year: int | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """(table_name, rows, status) per targeted table; a new empty warehouse unless one is given."""
    wh = warehouse or _fresh_warehouse(spark)
    res = run_load_all(spark, data_dir, wh, target, start_year, end_year)
    return spark.createDataFrame([(r.table_name, r.rows, r.status) for r in res],
                                 "table_name string, rows bigint, status string")


def fill_with_quarantine(spark: SparkSession, data_dir: str, wh: Warehouse, start_year: int | None = 2000,
                         end_year: int | None = None) -> DataFrame:
    """Store every row that breaks no rule, parents first; return one row per refused row, column and problem.

    A game that does not have exactly one home and one away row after the
    neutral-site repair is refused as ``sides`` and for nothing else.  All tables are
    filled as one change, so readers see the warehouse before or after it.
    """
    repaired = G.repaired_team_rows(_x(spark, data_dir, "team_game_logs"))
    uneven = saved(G.games_without_one_home_and_away(repaired).select(
        F.col("GAME_ID").cast("bigint").alias("game_id")), "uneven-games")
    refusals = uneven.select(F.lit("game").alias("table_name"), F.col("game_id").cast("string").alias("key_value"),
                             F.lit("game_id").alias("column_name"), F.lit("sides").alias("problem"))
    batches = _batches(spark, data_dir, start_year, end_year)
    with wh.change() as draft:
        draft.create_missing()
        for name in LOAD_ORDER:
            make, make_raw = batches[name]
            batch = (make_raw or make)()
            if name == "game":
                batch = batch.join(uneven, "game_id", "left_anti")
            found, stored, refused = QU.load_rows(draft, SPECS[name], batch)
            log.info("%s: stored %d, refused %d", name, stored, refused)
            refusals = refusals.unionByName(found.withColumn("table_name", F.lit(name)))
    return refusals.distinct()


def load_with_quarantine(spark: SparkSession, data_dir: str, start_year: int | None = 2000,
                         end_year: int | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Fill all tables of a new warehouse (unless one is given) and list what was refused, with reasons."""
    return fill_with_quarantine(spark, data_dir, warehouse or _fresh_warehouse(spark), start_year, end_year)


POSITION_SCORERS = """
    SELECT p.player_id, p.first_name, p.last_name, count(*) AS games, sum(b.pts) AS pts
    FROM player p JOIN player_box_score b USING (player_id) JOIN game g USING (game_id)
    WHERE p.position = :position AND g.season_year = :season_year
    GROUP BY p.player_id, p.first_name, p.last_name
"""


def sql_scan(spark: SparkSession, data_dir: str, query: str = POSITION_SCORERS, args: dict | None = None) -> DataFrame:
    """Result of a SQL query over the filled warehouse tables; values go in as named parameters.

    By default, the games and points of each player of one position in a season.
    """
    wh = _fresh_warehouse(spark)
    fill_with_quarantine(spark, data_dir, wh)
    if args is None and query == POSITION_SCORERS:
        args = {"position": "G", "season_year": "2023-24"}
    return wh.sql(query, args)


def table_lifecycle(spark: SparkSession, data_dir: str, target: str = "team") -> DataFrame:
    """Create and fill the tables, empty ``target`` and all that depends on it, and report both."""
    wh = _fresh_warehouse(spark)
    created = wh.create_missing()
    fill_with_quarantine(spark, data_dir, wh)
    before = {r["table_name"]: r["rows"] for r in wh.row_counts().collect()}
    emptied = wh.truncate(target)
    after = {r["table_name"]: r["rows"] for r in wh.row_counts().collect()}
    return spark.createDataFrame(
        [(name, place, emptied.index(name) + 1 if name in emptied else None, before[name], after[name])
         for place, name in enumerate(created, 1)],
        "table_name string, create_order int, truncate_order int, rows_before bigint, rows_after bigint")


ENVIRONMENTS = ("prod", "test")


def environment(spark: SparkSession, root: str, name: str) -> Warehouse:
    """The warehouse of one environment below ``root``."""
    if name not in ENVIRONMENTS:
        raise ValueError(f"unknown environment {name!r}; known are {', '.join(ENVIRONMENTS)}")
    return Warehouse(spark, f"{root}/{name}")


def reset_warehouse(spark: SparkSession, root: str, action: str = "truncate", target: str | None = None) -> DataFrame:
    """Empty the stored tables of an environment (``truncate``), or drop and create them again (``reset``).

    ``target`` names the environment; without it, both are meant.  Needs only the
    folder ``root``, so it works on what any earlier run has stored.  Either action
    is one change, goes child first and leaves six empty tables.  Returns
    ``environment, table_name, rows_before, rows_after`` for both environments.
    """
    if action not in ("truncate", "reset"):
        raise ValueError(f"unknown action {action!r}")
    chosen = ENVIRONMENTS if target is None else (environment(spark, root, target) and target,)
    count = lambda: {(name, r["table_name"]): r["rows"] for name in ENVIRONMENTS
                     for r in environment(spark, root, name).row_counts().collect()}
    before = count()
    for name in chosen:
        with environment(spark, root, name).change() as draft:
            if action == "reset":
                draft.drop(LOAD_ORDER)
                draft.create_missing()
            else:
                draft.empty(LOAD_ORDER[::-1])
    after = count()
    return spark.createDataFrame(
        [(*key, rows, after[key]) for key, rows in before.items()],
        "environment string, table_name string, rows_before bigint, rows_after bigint")


def conform_to_table(spark: SparkSession, data_dir: str, source: str = "player_game_logs",
                     target: str = "player_box_score") -> DataFrame:
    """The columns of an extract that a warehouse table has, under its names and in its order.

    Only names and order change.  A missing source column is an error.
    """
    spec = SPECS[target]
    names = {"min_played": "MIN"}
    return conform(_x(spark, data_dir, source),
                   [(names.get(c, c.upper()), c) for c in spec.column_names if c != spec.surrogate])


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every warehouse table after a default load into an empty warehouse, by name."""
    wh = _fresh_warehouse(spark)
    run_load_all(spark, data_dir, wh)
    return wh.row_counts()


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table_name, table_rows, column_name, ordinal) of the six tables after a default load."""
    wh = _fresh_warehouse(spark)
    run_load_all(spark, data_dir, wh)
    counts = {r["table_name"]: int(r["rows"]) for r in wh.row_counts().collect()}
    rows = []
    for name in sorted(LOAD_ORDER):
        for i, f in enumerate(wh.read(name).schema.fields, start=1):
            rows.append((name, counts[name], f.name, i))
    return spark.createDataFrame(rows, "table_name string, table_rows bigint, column_name string, ordinal int") \
        .orderBy("table_name", "ordinal")


def undrafted_players(spark: SparkSession, data_dir: str, start_year: int | None = 2000,
                      end_year: int | None = None) -> DataFrame:
    """Prepared players without a prepared draft row (an anti-join on player_id)."""
    players = LD.prepare_player(_x(spark, data_dir, "player_index"), start_year, end_year)
    drafts = LD.prepare_draft(_x(spark, data_dir, "player_index"), start_year, end_year).select("player_id")
    return players.join(drafts, "player_id", "left_anti").select(
        "player_id", "first_name", "last_name", "position", "from_year")


def enforce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the team, player and player box score batches that do not fit their declared types."""
    team = LD.type_violations(LD.prepare_team(_x(spark, data_dir, "team_info")), SPECS["team"])
    player = LD.type_violations(LD.prepare_player(_x(spark, data_dir, "player_index")), SPECS["player"])
    box = LD.prepare_player_box_score(_x(spark, data_dir, "player_game_logs"), raw=True) \
        .withColumn("player_box_id", F.lit(None).cast("bigint"))
    return team.unionByName(player).unionByName(LD.type_violations(box, SPECS["player_box_score"]))


def key_violations(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Natural-key values that are null or held by several rows, per raw extract.

    The report is written as a Parquet table (``out_path``, or a new folder
    under the shared folder) and read back.
    """
    parts = [Q.duplicate_keys(_x(spark, data_dir, t), NATURAL_KEYS[t], t)
             for t in ("team_info", "player_index", "team_rosters", "team_game_logs", "player_game_logs")]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    path = out_path or run_dir(spark, "key_violations")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


FOREIGN_KEYS = [
    ("team_game_logs", "TEAM_ID", "team_info", "TEAM_ID"),
    ("player_game_logs", "TEAM_ID", "team_info", "TEAM_ID"),
    ("team_rosters", "TeamID", "team_info", "TEAM_ID"),
    ("player_index", "TEAM_ID", "team_info", "TEAM_ID"),
    ("player_game_logs", "PLAYER_ID", "player_index", "PERSON_ID"),
    ("team_rosters", "PLAYER_ID", "player_index", "PERSON_ID"),
    ("player_game_logs", "GAME_ID", "team_game_logs", "GAME_ID"),
]


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null child values with no parent row, per relation, with the child row count."""
    out = None
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        part = Q.orphan_keys(_x(spark, data_dir, child), ccol, _x(spark, data_dir, parent), pcol,
                             f"{child}.{ccol} -> {parent}.{pcol}")
        out = part if out is None else out.unionByName(part)
    return out


BOX_COLUMNS = [c for c in SPECS["player_box_score"].column_names if c != "player_box_id"]


def upsert_player_box_scores(spark: SparkSession, base_dir: str, player_logs: DataFrame) -> DataFrame:
    """Merge player log rows into the stored player box score table; newest pull wins per (game, player).

    The stored table keeps each row's pull time (so a late, older row never
    replaces a newer one) and season; only the seasons the batch touches are
    rewritten, committed together as a new version, so readers see the old
    or the new table.  The merged table is returned.
    """
    batch = LD.prepare_player_box_score(player_logs, keep_pull=True, keep_season=True)
    upsert_partitioned(spark, base_dir, batch, ["game_id", "player_id"], "pulled_at", "season")
    return read_partitioned(spark, base_dir).select(*BOX_COLUMNS)


def main(argv=None) -> int:
    from courtside.session import build_session
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 2:
        print(__doc__)
        return 2
    logging.basicConfig(level=logging.INFO)
    if args[0] in ("truncate", "reset"):
        for r in reset_warehouse(build_session(), args[1], args[0], args[2] if len(args) > 2 else None).collect():
            print(f"{r.environment}\t{r.table_name}\t{r.rows_before}\t{r.rows_after}")
        return 0
    data_dir, root = args[0], args[1]
    target = args[2] if len(args) > 2 else "all"
    start = int(args[3]) if len(args) > 3 else 2000
    end = int(args[4]) if len(args) > 4 else None
    spark = build_session()
    res = run_load_all(spark, data_dir, Warehouse(spark, root), target, start, end)
    for r in res:
        print(f"{r.table_name}\t{r.rows}\t{r.status}")
    return 1 if any(r.status == "failed" for r in res) else 0


if __name__ == "__main__":
    sys.exit(main())
