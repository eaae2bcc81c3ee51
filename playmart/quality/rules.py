"""Data quality checks for entire stored models, reporting the violating row count for each declared rule."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators import constraints
from playmart.operators.collation import EXACT
from playmart.operators.relational import union_all
from playmart.sources.model import MAX_TEXT_LENGTH, PLAY_KEY_COLUMNS, SOURCE_TABLES
from playmart.sources.table import Table, Tables
from playmart.warehouse.lookups import get_plays_with_source_ids
from playmart.warehouse.schema import LOADED_TABLES


def check_source(source: Tables, collation: str = EXACT) -> DataFrame:
    """Return ``table_name``, ``rule``, ``column_names`` and ``bad_rows`` for each rule of the seven source tables.

    A source can become inconsistent because edit logs are applied without validation and extracts are
    taken at different times. Names must be unique under ``collation``.
    """
    return union_all(
        check
        for table in SOURCE_TABLES
        for check in _check_declared_rules(source, table, table.text_columns, collation)
    )


def check_warehouse(warehouse: Tables) -> DataFrame:
    """Return violation counts for the star schema in the ``check_source`` format. Any violation indicates an error.

    In addition to the declared rules, checks that every play is loaded once and has a date in ``dim_date``,
    and that each listener's versions are contiguous to the minute, with only the latest marked current.
    """
    plays = warehouse["fact_play_history"]
    date_keys = warehouse["dim_date"].selectExpr("date_key AS play_date_key")
    duplicate_plays = constraints.find_duplicate_values(
        get_plays_with_source_ids(warehouse, plays), PLAY_KEY_COLUMNS
    )
    orphan_date_keys = constraints.find_orphan_ids(plays, date_keys, "play_date_key")
    return union_all(
        [
            *(
                check
                for table in LOADED_TABLES.values()
                for check in _check_declared_rules(warehouse, table)
            ),
            _summarize_violations(
                duplicate_plays, "fact_play_history", "unique", PLAY_KEY_COLUMNS
            ),
            _summarize_violations(
                orphan_date_keys, "fact_play_history", "foreign_key", ["play_date_key"]
            ),
            _summarize_violations(
                _find_version_continuity_violations(warehouse["dim_listener"]),
                "dim_listener",
                "succession",
                ["from_dt", "to_dt"],
            ),
        ]
    )


def _check_declared_rules(
    tables: Tables,
    table: Table,
    text_columns: Sequence[str] = (),
    collation: str = EXACT,
) -> Iterator[DataFrame]:
    df = tables[table.name]
    row_checks = {("not_null", name): F.isnull(name) for name in table.not_null}
    for name in text_columns:
        row_checks |= {
            (rule, name): is_violation
            for rule, is_violation in constraints.text_rules(
                name, MAX_TEXT_LENGTH
            ).items()
        }
    violation_counts = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(name).alias("column_names"),
            F.count_if(is_violation).alias("bad_rows"),
        )
        for (rule, name), is_violation in row_checks.items()
    )
    yield df.agg(F.array(*violation_counts).alias("counts")).selectExpr(
        f"'{table.name}' AS table_name", "inline(counts)"
    )
    yield _summarize_violations(
        constraints.find_duplicate_values(df, table.key),
        table.name,
        "primary_key",
        table.key,
    )
    if table.unique:
        duplicates = constraints.find_duplicate_values(
            df, table.unique, collation=collation
        )
        yield _summarize_violations(duplicates, table.name, "unique", table.unique)
    for column, parent in table.parents.items():
        yield _summarize_violations(
            constraints.find_orphan_ids(df, tables[parent], column),
            table.name,
            "foreign_key",
            [column],
        )


def _summarize_violations(
    violations: DataFrame, table_name: str, rule: str, columns: Sequence[str]
) -> DataFrame:
    labels = (
        f"'{table_name}' AS table_name",
        f"'{rule}' AS rule",
        f"'{', '.join(columns)}' AS column_names",
    )
    return violations.selectExpr(*labels, "coalesce(sum(row_count), 0) AS bad_rows")


def _find_version_continuity_violations(versions: DataFrame) -> DataFrame:
    next_versions = versions.selectExpr(
        "source_listener_id", "version_no - 1 AS version_no", "from_dt AS next_from_dt"
    )
    version_pairs = versions.join(
        next_versions, ["source_listener_id", "version_no"], "left"
    )
    is_valid = "if(is_current, next_from_dt IS NULL, next_from_dt <=> to_dt + INTERVAL 1 MINUTE)"
    return version_pairs.where(f"NOT {is_valid}").selectExpr("1L AS row_count")
