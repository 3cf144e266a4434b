"""Loading a table row by row: rows that break a rule are set aside, all others are stored.

Each row of an unrounded batch gets the list of its problems: values that do not
fit their declared type, references without a stored parent row, failed value
checks.  Rows without problems are rounded to the declared types and appended;
the others are kept whole, with their problems, in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import key_text
from courtside.operators.loading import DECIMAL_LIMITS, with_surrogate
from courtside.session import saved
from courtside.sources.warehouse import TableSpec, Warehouse

PROBLEM = "array<struct<column_name:string,problem:string>>"


def _problem(broken: Column, column: str, problem: str) -> Column:
    return F.when(broken, F.struct(F.lit(column).alias("column_name"), F.lit(problem).alias("problem")))


def value_problems(spec: TableSpec) -> list[Column]:
    """Problems that a row's own values show; null for each rule it keeps.  Unknown (null) results pass."""
    out = [_problem(F.length(c) > limit, c, "too_long") for c, limit in spec.lengths.items()]
    for column, kind in spec.columns:
        if kind in DECIMAL_LIMITS:
            places, limit = DECIMAL_LIMITS[kind]
            out.append(_problem(F.abs(F.round(F.col(column).cast("double"), places)) >= limit, column, "overflow"))
    for name, rule in spec.checks:
        # a rule is named for the column it limits: 'pts_nonneg', 'fgm_le_fga'
        out.append(_problem(~F.expr(rule), name.removesuffix("_nonneg").split("_le_")[0], "check"))
    return out


def with_problems(batch: DataFrame, spec: TableSpec, warehouse: Warehouse) -> DataFrame:
    """``batch`` with ``problems``; references are looked up among the rows stored so far."""
    found = value_problems(spec)
    for columns, parent, keys in spec.foreign_keys:
        flag = f"_{columns[0]}_stored"
        parents = warehouse.read(parent).select(*[F.col(k).alias(c) for k, c in zip(keys, columns, strict=True)])
        batch = batch.join(parents.distinct().withColumn(flag, F.lit(True)), columns, "left")
        filled = F.lit(True)
        for column in columns:
            filled &= F.col(column).isNotNull()
        found.append(_problem(filled & F.col(flag).isNull(), columns[0], "no_parent"))
    problems = F.filter(F.array(*found), lambda p: p.isNotNull()).cast(PROBLEM)
    return batch.withColumn("problems", problems).drop(*[f"_{c[0]}_stored" for c, _, _ in spec.foreign_keys])


def declared(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Values at their declared types: minutes rounded half to even, percentages half up."""
    def value(column: str, kind: str) -> Column:
        if kind not in DECIMAL_LIMITS:
            return F.col(column)
        rounded = F.bround if column == "min_played" else F.round
        return rounded(F.col(column), DECIMAL_LIMITS[kind][0]).cast(kind)
    return batch.select(*[value(c, k).alias(c) for c, k in spec.columns if c != spec.surrogate])


def load_rows(warehouse: Warehouse, spec: TableSpec, batch: DataFrame) -> tuple[DataFrame, int, int]:
    """Store the rows that keep all rules; return the refusals and the numbers of stored and refused rows.

    The refused rows are set aside whole in the warehouse (``Warehouse.refused``).
    """
    with warehouse.change() as draft:
        judged = saved(with_problems(batch, spec, draft), f"{spec.name}-judged")
        good, refused = judged.where(F.size("problems") == 0), judged.where(F.size("problems") > 0)
        last = draft.read(spec.name).agg(F.max(spec.surrogate)).first()[0] if spec.surrogate else 0
        draft.append(spec.name, with_surrogate(declared(good, spec), spec, last or 0))
        draft.set_aside(spec.name, refused)
    count = judged.agg(F.count_if(F.size("problems") == 0), F.count_if(F.size("problems") > 0)).first()
    return refused.select(key_text(*spec.natural_key).alias("key_value"), F.inline("problems")), count[0], count[1]
