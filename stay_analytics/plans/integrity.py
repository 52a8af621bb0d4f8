"""Data-quality checks that replace the database's declared constraints.

Parquet tables carry no primary keys, foreign keys or NOT NULL enforcement,
so each constraint becomes a job that returns its violations:

* ``not_null_violations``   every declared column is required;
* ``primary_key_violations`` ids stored on more than one row;
* ``foreign_key_violations`` child keys with no parent row (eight keys);
* ``type_domain_violations`` text longer than declared, or feed dates that
  are not strict ``YYYY-MM-DD`` calendar dates.

All checks read raw input.  Each is a single scan plus at most one shuffle:
null checks explode only the offending cells, key checks aggregate by id, and
foreign keys are anti-joins against the distinct parent ids.  Only violation
rows travel further; clean data yields empty results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.columns import strict_date
from stay_analytics.operators.joins import broadcast_if_small
from stay_analytics.schema import DATABASE_TABLES, FOREIGN_KEYS, RESERVATION_FEED, TABLES

DATABASE_TABLE_NAMES = tuple(spec.name for spec in DATABASE_TABLES)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_not_null_violations(df: DataFrame, table: str) -> DataFrame:
    """``(table_name, id, column_name)`` for each required cell that is null."""
    spec = TABLES[table]
    flagged = F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in spec.column_names]))
    return (df.select(F.col(spec.key).alias("id"), flagged.alias("bad"))
            .where(F.size("bad") > 0)
            .select(F.lit(table).alias("table_name"), "id", F.explode("bad").alias("column_name"))
            .distinct())


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([table_not_null_violations(tables[t], t) for t in DATABASE_TABLE_NAMES])


NOT_NULL_VIOLATIONS_SQL = "\nUNION\n".join(
    f"SELECT '{spec.name}' AS table_name, id, '{c}' AS column_name FROM {spec.name} "
    f"WHERE {c} IS NULL"
    for spec in DATABASE_TABLES for c in spec.column_names)


def table_primary_key_violations(df: DataFrame, table: str) -> DataFrame:
    """``(table_name, id, n_rows)`` for ids stored on two or more rows."""
    key = TABLES[table].key
    return (df.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(F.lit(table).alias("table_name"), "id", "n_rows"))


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([table_primary_key_violations(tables[t], t) for t in DATABASE_TABLE_NAMES])


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.name}' AS table_name, id, COUNT(*) AS n_rows FROM {spec.name} "
    f"GROUP BY id HAVING COUNT(*) > 1"
    for spec in DATABASE_TABLES)


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(constraint_name, id, missing_key)`` for child keys that match no parent id.

    Null keys are left to the null check.  Parent ids count whatever else is
    wrong with their rows.
    """
    frames = []
    parent_sets: dict[str, DataFrame] = {}
    for fk in FOREIGN_KEYS:
        child = tables[fk.child]
        if fk.parent not in parent_sets:
            parent_ids = tables[fk.parent].select(F.col("id").alias("parent_id"))
            parent_sets[fk.parent] = broadcast_if_small(parent_ids.distinct(), bound_by=parent_ids)
        parents = parent_sets[fk.parent]
        orphans = (child.select(F.col("id"), F.col(fk.column).alias("missing_key"))
                   .where(F.col("missing_key").isNotNull())
                   .join(parents, F.col("missing_key") == F.col("parent_id"), "left_anti"))
        frames.append(orphans.select(F.lit(fk.name).alias("constraint_name"), "id",
                                     "missing_key").distinct())
    return union_all(frames)


FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION\n".join(
    f"SELECT '{fk.name}' AS constraint_name, c.id, c.{fk.column} AS missing_key "
    f"FROM {fk.child} c WHERE c.{fk.column} IS NOT NULL "
    f"AND c.{fk.column} NOT IN (SELECT id FROM {fk.parent} WHERE id IS NOT NULL)"
    for fk in FOREIGN_KEYS)

FK_CHILD_TABLE = {fk.name: fk.child for fk in FOREIGN_KEYS}


def table_type_domain_violations(df: DataFrame, table: str) -> DataFrame:
    """``(table_name, id, column_name)`` for non-null values outside their declared domain.

    Text longer than its declared length (in characters) breaks the domain, as
    does a date text that is not exactly ``YYYY-MM-DD`` naming a real day.
    Typed numeric and date columns fit by construction.
    """
    spec = TABLES[table]
    checks = [F.when(F.length(c) > n, F.lit(c)) for c, n in spec.max_lengths.items()]
    checks += [F.when(F.col(c).isNotNull() & strict_date(c).isNull(), F.lit(c))
               for c in spec.date_texts]
    if not checks:
        return df.sparkSession.createDataFrame(
            [], "table_name string, id bigint, column_name string")
    flagged = F.array_compact(F.array(*checks))
    return (df.select(F.col(spec.key).alias("id"), flagged.alias("bad"))
            .where(F.size("bad") > 0)
            .select(F.lit(table).alias("table_name"), "id", F.explode("bad").alias("column_name"))
            .distinct())


TYPE_DOMAIN_TABLES = DATABASE_TABLE_NAMES + (RESERVATION_FEED.name,)


def type_domain_violations(tables: dict[str, DataFrame], names=TYPE_DOMAIN_TABLES) -> DataFrame:
    checked = [t for t in names if TABLES[t].max_lengths or TABLES[t].date_texts]
    return union_all([table_type_domain_violations(tables[t], t) for t in checked])


_STRICT_DATE_SQL = ("(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                    "AND substr({c}, 1, 4) <> '0000' "
                    "AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)")

TYPE_DOMAIN_VIOLATIONS_SQL = "\nUNION\n".join(
    [f"SELECT '{spec.name}' AS table_name, id, '{c}' AS column_name FROM {spec.name} "
     f"WHERE length({c}) > {n}"
     for spec in DATABASE_TABLES for c, n in spec.max_lengths.items()]
    + [f"SELECT 'reservation_feed' AS table_name, event_id AS id, '{c}' AS column_name "
       f"FROM reservation_feed WHERE {c} IS NOT NULL AND NOT {_STRICT_DATE_SQL.format(c=c)}"
       for c in RESERVATION_FEED.date_texts])


def violations_by_row(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, id, reason)`` for every row of the seven tables breaking a check."""
    nn = not_null_violations(tables).select("table_name", "id", F.lit("not_null").alias("reason"))
    pk = primary_key_violations(tables).select("table_name", "id",
                                               F.lit("primary_key").alias("reason"))
    td = type_domain_violations(tables, DATABASE_TABLE_NAMES).select(
        "table_name", "id", F.lit("type_domain").alias("reason"))
    child = F.create_map(*[x for name, table in FK_CHILD_TABLE.items()
                           for x in (F.lit(name), F.lit(table))])
    fk = foreign_key_violations(tables).select(
        child[F.col("constraint_name")].alias("table_name"), "id",
        F.lit("foreign_key").alias("reason"))
    return union_all([nn, pk, td, fk])


def quarantine_reasons(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, id, reasons)``: each quarantined row key with its sorted reasons."""
    return (violations_by_row(tables).groupBy("table_name", "id")
            .agg(F.array_sort(F.collect_set("reason")).alias("reasons")))


QUARANTINE_BAD_ROWS_SQL = f"""
WITH v AS (
  SELECT table_name, id, 'not_null' AS reason FROM ({NOT_NULL_VIOLATIONS_SQL})
  UNION ALL SELECT table_name, id, 'primary_key' FROM ({PRIMARY_KEY_VIOLATIONS_SQL})
  UNION ALL SELECT table_name, id, 'type_domain' FROM ({TYPE_DOMAIN_VIOLATIONS_SQL})
            WHERE table_name <> 'reservation_feed'
  UNION ALL SELECT CASE constraint_name
                     {' '.join(f"WHEN '{k}' THEN '{v}'" for k, v in FK_CHILD_TABLE.items())}
                   END, id, 'foreign_key' FROM ({FOREIGN_KEY_VIOLATIONS_SQL}))
SELECT table_name, id, list_sort(list_distinct(list(reason))) AS reasons
FROM v GROUP BY table_name, id
"""


def split_clean(tables: dict[str, DataFrame], reasons: DataFrame) -> dict[str, DataFrame]:
    """Each table's rows whose id is not quarantined, unchanged."""
    clean = {}
    for name in DATABASE_TABLE_NAMES:
        bad = reasons.where(F.col("table_name") == name).select(F.col("id").alias("bad_id"))
        df = tables[name]
        clean[name] = df.join(bad, df["id"].eqNullSafe(bad["bad_id"]), "left_anti")
    return clean


def violation_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, violations)``: rows the four checks return, charged to each table."""
    child = F.create_map(*[x for name, table in FK_CHILD_TABLE.items()
                           for x in (F.lit(name), F.lit(table))])
    rows = union_all([
        not_null_violations(tables).select("table_name"),
        primary_key_violations(tables).select("table_name"),
        type_domain_violations(tables, DATABASE_TABLE_NAMES).select("table_name"),
        foreign_key_violations(tables).select(child[F.col("constraint_name")].alias("table_name")),
    ])
    return rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
