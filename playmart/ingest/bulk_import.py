"""Bulk import rows into the source tables, enforcing all integrity constraints."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.concurrency import map_concurrently, run_concurrently
from playmart.ingest.screening import (
    has_invalid_text,
    is_orphan,
    with_match_key,
    with_parent_flags,
)
from playmart.operators.collation import EXACT
from playmart.operators.constraints import has_null
from playmart.operators.relational import (
    anti_join_stored,
    first_per_key,
    union_all,
    null_safe_anti_join,
)
from playmart.scratch import ScratchScope, materialize
from playmart.sources import model
from playmart.sources.mixed import select_table_rows
from playmart.sources.store import Transaction, TableStore
from playmart.sources.table import Table, Tables

IMPORT_QUARANTINE = Table(
    "import_quarantine", {**model.IMPORT_ROWS.columns, "verdict": "string"}
)
IMPORT_ACCEPTED = Table("import_accepted", model.IMPORT_ROWS.columns)


def import_batch(
    spark: SparkSession, import_rows: DataFrame, source: str, collation: str = EXACT
) -> DataFrame:
    """Append valid import rows to the stored tables, parents first, and quarantine the rest.

    Each row gets the first verdict that applies:

    * ``bad_entity``: its entity is not a source table.
    * ``missing``: a required value is null.
    * ``bad_text``: a name or email is blank or too long.
    * ``orphan``: it references a parent that is neither stored nor accepted.
    * ``duplicate_key``: its key already exists, or is shared by a lower ``row_id`` that passed the checks above.
    * ``duplicate_name``: the same check for the unique name, or unique column pair that includes a name. Names and
      emails are compared using ``collation``.
    * ``accepted``.

    All tables are updated atomically. Accepted rows are also recorded unmodified in ``import_accepted``, which
    makes the import idempotent: rerunning a batch neither inserts nor quarantines anything.

    Returns:
        The import rows with their ``verdict``.
    """
    with ScratchScope() as scope, TableStore(spark, source).change() as txn:
        staged_tables = {table.name: txn[table.name] for table in model.SOURCE_TABLES}
        results: list[_ValidationResult] = []
        for tables in model.DEPENDENCY_LEVELS:
            for result in map_concurrently(
                spark,
                partial(_validate_table_rows, import_rows, staged_tables, collation),
                tables,
            ):
                staged_tables[result.table] = staged_tables[result.table].unionByName(
                    result.accepted
                )
                results.append(result)
        stage_verdicts = union_all(result.verdicts for result in results)
        verdicts = stage_verdicts.groupBy("row_id").agg(
            F.expr("max_by(verdict, hurdle) AS verdict")
        )
        validated_df, *_ = run_concurrently(
            spark,
            lambda: scope.keep(
                import_rows.join(verdicts, "row_id", "left").fillna(
                    {"verdict": "bad_entity"}
                )
            ),
            *(partial(txn.append, result.table, result.accepted) for result in results),
        )
        _record_accepted_and_quarantined(txn, validated_df)
    return validated_df


class _ValidationResult(NamedTuple):
    table: str
    accepted: DataFrame
    verdicts: DataFrame


def _validate_table_rows(
    import_rows: DataFrame, source: Tables, collation: str, table: Table
) -> _ValidationResult:
    """Validate the import rows for one table. ``source`` includes the parent rows accepted so far."""
    checked_df = _apply_row_checks(
        select_table_rows(import_rows, table, "row_id"), table, source
    )
    if table.parents:
        checked_df = materialize(checked_df)
    stored_df = source[table.name]
    accepted_df = new_key_df = materialize(
        _first_rows_per_new_key(
            checked_df.where("verdict IS NULL"), stored_df, table.key
        )
    )
    if table.unique:
        is_exempt = has_null(table.unique)
        candidate_df, existing_df = (
            with_match_key(df, table.unique, collation)
            for df in (new_key_df, stored_df)
        )
        new_name_df = _first_rows_per_new_key(
            candidate_df.where(~is_exempt), existing_df, ["identity"]
        ).drop("identity")
        accepted_df = materialize(new_key_df.where(is_exempt).unionByName(new_name_df))
    # Each row appears once per validation stage it reached, with the verdict that applies if it stops there.
    verdicts = union_all(
        [
            checked_df.selectExpr(
                "row_id", "1 AS hurdle", "coalesce(verdict, 'duplicate_key') AS verdict"
            ),
            new_key_df.selectExpr(
                "row_id", "2 AS hurdle", "'duplicate_name' AS verdict"
            ),
            accepted_df.selectExpr("row_id", "3 AS hurdle", "'accepted' AS verdict"),
        ]
    )
    return _ValidationResult(table.name, table.conform(accepted_df), verdicts)


def _record_accepted_and_quarantined(txn: Transaction, validated_df: DataFrame) -> None:
    """Append each full import row to the accepted or quarantine table, skipping rows already in either."""
    txn.ensure(IMPORT_QUARANTINE, IMPORT_ACCEPTED)
    recorded_df = union_all([txn[IMPORT_ACCEPTED.name], txn[IMPORT_QUARANTINE.name]])
    new_df = null_safe_anti_join(
        validated_df, recorded_df, list(model.IMPORT_ROWS.columns)
    )
    run_concurrently(
        txn.spark,
        lambda: txn.append(IMPORT_ACCEPTED.name, new_df.where("verdict = 'accepted'")),
        lambda: txn.append(
            IMPORT_QUARANTINE.name, new_df.where("verdict != 'accepted'")
        ),
    )


def _apply_row_checks(
    incoming_df: DataFrame, table: Table, source: Tables
) -> DataFrame:
    """Add a ``verdict`` column with the first failed row-level check, or null if all checks pass."""
    verdict = F.when(has_null(table.not_null), "missing").when(
        has_invalid_text(table), "bad_text"
    )
    verdict = verdict.when(is_orphan(table), "orphan").alias("verdict")
    return with_parent_flags(incoming_df, table, source).select(
        *incoming_df.columns, verdict
    )


def _first_rows_per_new_key(
    df: DataFrame, stored_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the lowest ``row_id``, and exclude keys already in ``stored_df``."""
    return anti_join_stored(
        first_per_key(df, key_cols, ["row_id"]), stored_df, key_cols
    )
