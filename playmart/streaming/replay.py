"""Replay recorded logs through a streaming job for backfills or testing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import map_concurrently
from playmart.sources.table import Tables
from playmart.streaming.job import StreamJob

# Numeric SQL expression that orders each log's rows by arrival.
_ARRIVAL_ORDER_EXPRS = {
    "play_feed": "(received_at - TIMESTAMP_NTZ '1970-01-01') div INTERVAL 1 MILLISECOND",
    "listener_edits": "edit_id",
    "entry_edits": "edit_id",
}


def replay(
    job: StreamJob, logs: Tables, landing_path: str, num_batches: int = 3
) -> DataFrame:
    """Replay all of the job's input rows, unchanged, in roughly equal batches ordered by arrival.

    After each batch is written, the job resumes from its checkpoint, processes the available data, and stops.

    Returns:
        The job's final result.
    """
    table_names = [table.name for table in job.INPUTS]
    table_batches = map_concurrently(
        job.spark,
        lambda name: _split_by_arrival(
            logs[name], _ARRIVAL_ORDER_EXPRS[name], num_batches
        ),
        table_names,
    )
    for batch in zip(*table_batches):
        for name, df in zip(table_names, batch):
            df.write.mode("append").parquet(f"{landing_path}/{name}")
        job.start(landing_path).awaitTermination()
    return job.result()


def _split_by_arrival(
    log_df: DataFrame, arrival_expr: str, num_batches: int
) -> list[DataFrame]:
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = (
        log_df.select(F.percentile_approx(F.expr(arrival_expr), percentiles)).first()[0]
        or [0] * num_batches
    )
    batch_index_expr = " + ".join(
        [
            "0",
            *(f"if({arrival_expr} > {boundary}, 1, 0)" for boundary in boundaries[:-1]),
        ]
    )
    return [log_df.where(f"{batch_index_expr} = {i}") for i in range(num_batches)]
