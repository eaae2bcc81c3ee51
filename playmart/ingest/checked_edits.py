"""Apply the edit logs, enforcing all source integrity constraints and quarantining rejected edits."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.concurrency import map_concurrently, run_concurrently
from playmart.ingest.edit_logs import (
    EDITED_TABLES,
    get_table_edits,
    get_log_table,
    get_latest_unapplied_edits,
    write_edits,
)
from playmart.ingest.screening import has_invalid_text, is_orphan, with_parent_flags
from playmart.operators.changes import apply_change_log
from playmart.operators.constraints import has_null
from playmart.operators.edits import update_where
from playmart.operators.relational import (
    first_per_key,
    flag_matches,
    skew_join,
    union_all,
    null_safe_anti_join,
)
from playmart.scratch import ScratchScope, materialize
from playmart.sources.extracts import open_tables
from playmart.sources.model import (
    EDIT_LOGS,
    EDIT_ORDER,
    DEPENDENCY_LEVELS,
    SOURCE_TABLES,
)
from playmart.sources.store import Transaction, TableStore
from playmart.sources.table import Table, Tables


def apply_validated_edits(
    spark: SparkSession, logs: str | Tables, source: str
) -> DataFrame:
    """Apply valid edits to the store at ``source``: upserts with parents first, then deletes with children first.

    Each edit gets the first verdict that applies:

    * ``bad_entity``: its entity is not a catalog table.
    * ``missing``: its key is null, or it upserts a null into a required column.
    * ``bad_text``: it upserts a name or email that is blank or too long.
    * ``superseded``: a later edit for the same key passed the checks above, or was applied in a previous run.
    * ``orphan``: it upserts a reference to a row that is neither stored nor being inserted.
    * ``duplicate_name``: it upserts a unique name already stored under another key or used by an earlier edit.
    * ``referenced``: it deletes a stored row that a remaining row still references.
    * ``accepted``, even if it is a no-op.

    All tables are updated atomically, with no new constraint violations. Edits that are neither accepted nor
    superseded are recorded in full, without duplicates, in ``<log>_quarantine``.

    Returns:
        The ``log_name``, ``edit_id`` and ``verdict`` of every edit.
    """
    logs = open_tables(spark, logs)
    levels = [
        [table for table in tables if table in EDITED_TABLES]
        for tables in DEPENDENCY_LEVELS
    ]
    with ScratchScope() as scope, TableStore(spark, source).change() as change:
        latest: dict[str, DataFrame] = {}
        for validate, ordered_levels in (
            (partial(_validate_writes, logs), levels),
            (_validate_deletes, levels[-2::-1]),
        ):
            for tables in ordered_levels:
                validated_edits = map_concurrently(
                    spark, partial(validate, change, latest), tables
                )
                latest |= {
                    table.name: edits for table, edits in zip(tables, validated_edits)
                }
        verdicts = scope.keep(
            union_all(_resolve_verdicts(log, logs, latest) for log in EDIT_LOGS)
        )
        run_concurrently(
            spark,
            *(
                partial(
                    write_edits, change, table, _filter_accepted(latest[table.name])
                )
                for table in EDITED_TABLES
            ),
            *(
                partial(_quarantine, change, log, logs[log.name], verdicts)
                for log in EDIT_LOGS
            ),
        )
    return verdicts


def _apply_row_checks(table: Table, logs: Tables) -> DataFrame:
    """Return a table's edits with a ``fault`` column naming the first failed row-level check, if any."""
    is_upsert = ~F.col("is_delete")
    has_missing_value = has_null(table.key) | is_upsert & has_null(table.required)
    failure_reason = F.when(has_missing_value, "missing").when(
        is_upsert & has_invalid_text(table), "bad_text"
    )
    return get_table_edits(table, logs).withColumn("fault", failure_reason)


def _filter_accepted(edits: DataFrame) -> DataFrame:
    return edits.where("verdict = 'accepted'")


def _validate_writes(
    logs: Tables, stored: Tables, latest: Mapping[str, DataFrame], table: Table
) -> DataFrame:
    """Return the latest applicable edit per key with its ``verdict``. Deletes are provisionally accepted."""
    edits = get_latest_unapplied_edits(
        stored,
        table,
        _apply_row_checks(table, logs).where("fault IS NULL").drop("fault"),
    )
    parent_keys = {
        parent: union_all(
            [stored[parent], _filter_accepted(latest[parent]).where("NOT is_delete")]
        )
        .select(column)
        .distinct()
        for column, parent in table.parents.items()
    }
    verdict = F.when(~F.col("is_delete") & is_orphan(table), "orphan").otherwise(
        "accepted"
    )
    edits = materialize(
        with_parent_flags(edits, table, parent_keys).select(
            *edits.columns, verdict.alias("verdict")
        )
    )
    if not table.unique:
        return edits
    (key,) = table.key
    candidate_df = _filter_accepted(edits).where(
        ~F.col("is_delete") & ~has_null(table.unique)
    )
    existing_df = (
        stored[table.name]
        .groupBy(*table.unique)
        .agg(F.min(key).alias("lowest"), F.max(key).alias("highest"))
    )
    eligible_df = skew_join(candidate_df, existing_df, table.unique, "left").where(
        f"lowest IS NULL OR lowest = {key} AND highest = {key}"
    )
    duplicate_df = candidate_df.join(
        first_per_key(eligible_df, table.unique, EDIT_ORDER), "edit_id", "left_anti"
    )
    return _mark_rejected(edits, duplicate_df, "duplicate_name")


def _validate_deletes(
    stored: Tables, latest: Mapping[str, DataFrame], table: Table
) -> DataFrame:
    """Reject deletes of stored rows that child rows still reference. All child edits must already be validated."""

    def apply_accepted_edits(child: Table) -> DataFrame:
        if child.name not in latest:
            return stored[child.name]
        return apply_change_log(
            stored[child.name],
            _filter_accepted(latest[child.name]),
            child.key,
            EDIT_ORDER,
        )

    (key,) = table.key
    referenced_keys = union_all(
        apply_accepted_edits(child).select(key)
        for child in SOURCE_TABLES
        if key in child.parents
    ).distinct()
    deletes = (
        latest[table.name].where("is_delete").join(stored[table.name], key, "left_semi")
    )
    return _mark_rejected(
        latest[table.name],
        deletes.join(referenced_keys, key, "left_semi"),
        "referenced",
    )


def _mark_rejected(edits: DataFrame, rejected_df: DataFrame, verdict: str) -> DataFrame:
    flagged_df = flag_matches(edits, rejected_df, ["edit_id"], "is_refused")
    return materialize(
        update_where(flagged_df, F.col("is_refused"), {"verdict": F.lit(verdict)}).drop(
            "is_refused"
        )
    )


def _resolve_verdicts(
    log: Table, logs: Tables, latest: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each edit's final verdict, taken from the last validation stage it reached."""
    stage_verdicts = [
        logs[log.name].selectExpr("edit_id", "0 AS hurdle", "'bad_entity' AS verdict")
    ]
    for table in (table for table in EDITED_TABLES if get_log_table(table) is log):
        stage_verdicts += [
            _apply_row_checks(table, logs).selectExpr(
                "edit_id", "1 AS hurdle", "coalesce(fault, 'superseded') AS verdict"
            ),
            latest[table.name].selectExpr("edit_id", "2 AS hurdle", "verdict"),
        ]
    verdicts = (
        union_all(stage_verdicts)
        .groupBy("edit_id")
        .agg(F.expr("max_by(verdict, hurdle) AS verdict"))
    )
    return verdicts.selectExpr(f"'{log.name}' AS log_name", "*")


def _quarantine(
    change: Transaction, log: Table, edits: DataFrame, verdicts: DataFrame
) -> None:
    quarantine_table = Table(
        f"{log.name}_quarantine", {**log.columns, "verdict": "string"}
    )
    change.ensure(quarantine_table)
    rejections = verdicts.where(
        f"log_name = '{log.name}' AND verdict NOT IN ('accepted', 'superseded')"
    )
    rejected_df = skew_join(edits, rejections, "edit_id").distinct()
    change.append(
        quarantine_table.name,
        null_safe_anti_join(rejected_df, change[quarantine_table.name], ["edit_id"]),
    )
