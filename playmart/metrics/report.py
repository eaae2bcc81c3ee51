"""Publish a model's metrics as one report, and reconcile the source and warehouse reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.concurrency import map_concurrently
from playmart.metrics.base import SHARED_METRICS, Metrics
from playmart.metrics.source import SourceMetrics
from playmart.metrics.warehouse import WarehouseMetrics
from playmart.operators.collation import EXACT
from playmart.operators.relational import union_all
from playmart.scratch import ScratchScope
from playmart.sources.extracts import open_tables
from playmart.sources.store import Snapshot, TableStore
from playmart.sources.table import Tables

RELATIVE_TOLERANCE = 1e-9


def write_source_report(
    spark: SparkSession,
    source: str | Tables,
    output: str,
    as_of: date | None = None,
    collation: str = EXACT,
) -> Snapshot:
    """Write the sixteen source metrics to ``output``, one table per metric, replacing the previous report."""
    return _write_report(
        spark, SourceMetrics(open_tables(spark, source), as_of, collation), output
    )


def write_warehouse_report(
    spark: SparkSession,
    warehouse: str | Tables,
    output: str,
    as_of: date | None = None,
    collation: str = EXACT,
) -> Snapshot:
    """Write the seventeen warehouse metrics to ``output``, all computed from the same warehouse snapshot."""
    return _write_report(
        spark, WarehouseMetrics(open_tables(spark, warehouse), as_of, collation), output
    )


def _write_report(spark: SparkSession, metrics: Metrics, output: str) -> Snapshot:
    store = TableStore(spark, output)
    with ScratchScope(), store.change() as txn:
        metrics.share_scans()
        map_concurrently(
            spark, lambda name: txn.save(name, metrics.compute(name)), metrics.NAMES
        )
    return store.snapshot()


def summarize_report(report: Tables, metric_names: Sequence[str]) -> DataFrame:
    """Return each metric's number, name and ``row_count``."""
    return union_all(
        report[name].selectExpr(
            f"{number} AS metric_no",
            f"'{name}' AS metric_name",
            "count(*) AS row_count",
        )
        for number, name in enumerate(metric_names, start=1)
    )


def compare_reports(source_report: Tables, warehouse_report: Tables) -> DataFrame:
    """Count matched, source-only and warehouse-only rows for each shared metric.

    Rows are compared on their common columns using null-safe equality. Text must match exactly, while a
    double column (at most one per metric) must match within ``RELATIVE_TOLERANCE``.
    """

    def union_metric_rows(name: str) -> DataFrame:
        source_df = source_report[name]
        warehouse_df = warehouse_report[name]
        shared_dtypes = {
            column: dtype
            for column, dtype in source_df.dtypes
            if column in warehouse_df.columns
        }
        exact_cols = ", ".join(
            column for column, dtype in shared_dtypes.items() if dtype != "double"
        )
        double_col = next(
            (column for column, dtype in shared_dtypes.items() if dtype == "double"),
            "double(NULL)",
        )
        exprs = (
            f"'{name}' AS metric_name",
            f"to_json(struct({exact_cols})) AS exact",
            f"{double_col} AS fraction",
        )
        return source_df.selectExpr(*exprs, "true AS in_source").union(
            warehouse_df.selectExpr(*exprs, "false")
        )

    combined_df = union_all(map(union_metric_rows, SHARED_METRICS))
    candidates = combined_df.groupBy("metric_name", "exact").agg(
        F.expr("count_if(in_source) AS source_rows"),
        F.expr("count_if(NOT in_source) AS warehouse_rows"),
        F.expr("max(fraction) FILTER (WHERE in_source) AS a"),
        F.expr("max(fraction) FILTER (WHERE NOT in_source) AS b"),
    )
    within_tolerance = (
        f"a <=> b OR abs(a - b) <= {RELATIVE_TOLERANCE} * greatest(abs(a), abs(b))"
    )
    counts = (
        candidates.selectExpr(
            "*",
            f"if({within_tolerance}, least(source_rows, warehouse_rows), 0) AS pairs",
        )
        .groupBy("metric_name")
        .agg(
            F.expr("sum(pairs) AS matched"),
            F.expr("sum(source_rows - pairs) AS source_only"),
            F.expr("sum(warehouse_rows - pairs) AS warehouse_only"),
        )
    )
    names_df = combined_df.sparkSession.range(1).select(
        F.explode(F.lit(list(SHARED_METRICS))).alias("metric_name")
    )
    return names_df.join(counts, "metric_name", "left").fillna(0)
