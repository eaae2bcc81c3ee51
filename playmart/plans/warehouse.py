"""Plans that load and maintain the warehouse.

The initial load reads the extracts. The incremental load, where a plan has one, reads the source with
the edit logs and the play feed applied.
"""

import uuid
from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.errors import LoadFailed
from playmart.functions.dates import timestamp_ntz_literal, month_key, month_label
from playmart.ingest.edit_logs import apply_edit_logs, build_current_source
from playmart.ingest.play_feed import append_unchecked, deduplicate_plays
from playmart.ingest.repairs import closed_accounts, unused_accounts
from playmart.metrics.dashboard import refresh_dashboard
from playmart.metrics.source import SourceMetrics
from playmart.metrics.warehouse import WarehouseMetrics
from playmart.operators.collation import IGNORE_CASE
from playmart.operators.relational import union_all
from playmart.plans.dates import (
    AS_OF,
    EIGHT_DAY_RUNS,
    FIRST_RUN,
    HALF_YEARLY_RUNS,
    RERUN,
    SECOND_RUN,
)
from playmart.plans.source import copy_source
from playmart.quality import audit, rules
from playmart.scratch import in_own_scope, materialize, new_scratch_path
from playmart.sources.databases import open_database
from playmart.sources.extracts import Extracts
from playmart.sources.keys import KeyPolicy
from playmart.sources.model import (
    GENRE,
    INPUT_TABLES,
    LISTENER,
    PLAY_HISTORY,
    SONG,
    SOURCE_TABLES,
)
from playmart.sources.store import Snapshot, TableStore
from playmart.sources.table import MONTH_KEY, Table, Tables
from playmart.sources.views import LazyViews
from playmart.warehouse import history, lookups, maintenance
from playmart.warehouse.calendar import build_play_calendar
from playmart.warehouse.catch_up import catch_up
from playmart.warehouse.load import load_warehouse
from playmart.warehouse.play_keys import assign_play_keys
from playmart.warehouse.publishing import Database, publish_models
from playmart.warehouse.schema import LOADED_TABLES, get_source_table_name

PURGED_GENRES = (10, 15)


def etl_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load and count each table's total rows and rows with unknown values."""
    status = load_warehouse(
        spark, data_dir, new_scratch_path(spark, "warehouse"), FIRST_RUN
    )
    return audit.count_unknown_rows(status.loaded())


def etl_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the incremental load inserts, updates and deletes in each table."""
    return audit.count_changes(
        *_run_initial_and_incremental_loads(spark, data_dir), LOADED_TABLES.values()
    )


def etl_rerun_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same source twice and count the rows the rerun changed; an idempotent load changes none."""
    load = partial(
        load_warehouse, spark, data_dir, new_scratch_path(spark, "warehouse")
    )
    before = load(FIRST_RUN).loaded()
    after = load(RERUN).loaded()
    last_updated_df = union_all(
        after[name].selectExpr(
            f"'{name}' AS table_name", "max(updated_dt) AS last_updated"
        )
        for name in LOADED_TABLES
    )
    changes_df = audit.count_changes(before, after, LOADED_TABLES.values()).join(
        last_updated_df, "table_name"
    )
    return changes_df.selectExpr(
        "table_name",
        "row_count",
        "inserted + updated + deleted AS changed_rows",
        "last_updated",
    )


def etl_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the incremental load before the fact tables, rerun it, and count each listener's versions and plays."""
    inputs = Extracts(spark, data_dir)
    load = partial(
        load_warehouse,
        spark,
        warehouse=new_scratch_path(spark, "warehouse"),
        keys=KeyPolicy.MERGE_COPIES,
    )
    load(inputs, run_at=FIRST_RUN).loaded()
    status = load(
        build_current_source(inputs), run_at=SECOND_RUN, should_stop=lambda: True
    )
    if status.outcome != "stopped":
        raise LoadFailed(
            f"the load was to stop halfway but ended as {status.outcome}: {status.reason}"
        )
    return audit.count_per_listener(
        load(build_current_source(inputs), run_at=SECOND_RUN).loaded()
    )


def etl_load_added_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stored source four times and count, per load, the plays in new files, loaded plays and pending plays.

    The second load sees no changes, the third the feed's plays, and the fourth the edit logs' listeners and songs.
    """
    inputs = Extracts(spark, data_dir)
    root = new_scratch_path(spark, "warehouse")
    source_root = copy_source(spark, inputs).root
    load = partial(
        load_warehouse,
        spark,
        source_root,
        root,
        tables=["fact_play_history"],
        keys=KeyPolicy.MERGE_COPIES,
    )
    snapshots = [load(FIRST_RUN).loaded(), load(RERUN).loaded()]
    append_unchecked(spark, inputs["play_feed"], source_root)
    snapshots.append(load(SECOND_RUN).loaded())
    apply_edit_logs(spark, inputs, source_root, (LISTENER, SONG))
    return audit.count_plays_per_load([*snapshots, load(SECOND_RUN).loaded()])


def etl_load_after_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase accounts with no plays between two loads, and list every listener and playlist surrogate key issued."""
    source = copy_source(spark, data_dir)
    load = partial(
        load_warehouse,
        spark,
        source.root,
        new_scratch_path(spark, "warehouse"),
        keys=KeyPolicy.MERGE_COPIES,
    )
    initial_snapshot = load(FIRST_RUN).loaded()
    maintenance.erase_listeners(
        spark, source.root, initial_snapshot.root, unused_accounts(source)
    )
    apply_edit_logs(spark, data_dir, source.root)
    return audit.issued_keys(
        [initial_snapshot, load(SECOND_RUN).loaded()], ("listener", "playlist")
    )


def publish_named_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both models as databases, open them by name, and reconcile keys before and after the incremental load."""
    inputs = Extracts(spark, data_dir)
    suffix = uuid.uuid4().hex
    source = Database(f"source_{suffix}", copy_source(spark, inputs).root)
    warehouse = Database(f"warehouse_{suffix}", new_scratch_path(spark, "warehouse"))
    load = partial(
        load_warehouse, spark, source.root, warehouse.root, keys=KeyPolicy.MERGE_COPIES
    )

    def reconcile_keys(stage: str) -> DataFrame:
        counts_df = audit.compare_keys(
            open_database(spark, source.name), open_database(spark, warehouse.name)
        )
        return materialize(counts_df.selectExpr(f"'{stage}' AS stage", "*"))

    load(FIRST_RUN).loaded()
    publish_models(spark, source, warehouse)
    apply_edit_logs(spark, inputs, source.root)
    append_unchecked(spark, inputs["play_feed"], source.root)
    before_df = reconcile_keys("before")
    load(SECOND_RUN).loaded()
    return before_df.union(reconcile_keys("after"))


def refresh_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard after each load and after a purge, and return its plays per month and genre each time."""
    inputs = Extracts(spark, data_dir)
    root = new_scratch_path(spark, "warehouse")
    load = partial(
        load_warehouse,
        spark,
        warehouse=root,
        tables=["fact_play_history"],
        keys=KeyPolicy.MERGE_COPIES,
    )
    dashboard_root = new_scratch_path(spark, "dashboard")

    def refresh(refresh_no: int) -> DataFrame:
        result = refresh_dashboard(spark, root, dashboard_root)
        month_changed = (
            F.expr("int(replace(month, '-'))")
            .isin(result.months)
            .alias("month_changed")
        )
        return result.dashboard["monthly_genre_plays"].select(
            F.lit(refresh_no).alias("refresh_no"), "*", month_changed
        )

    load(inputs, run_at=FIRST_RUN).loaded()
    first_refresh_df = refresh(1)
    load(build_current_source(inputs), run_at=SECOND_RUN).loaded()
    second_refresh_df = refresh(2)
    maintenance.purge_loaded_plays(spark, root, PURGED_GENRES, SECOND_RUN.date())
    return union_all([first_refresh_df, second_refresh_df, refresh(3)])


def check_loaded_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse with listener history and count the rows that violate each data-quality rule."""
    return rules.check_warehouse(
        load_star(spark, data_dir, *LOADED_TABLES, with_history=True)
    )


def load_dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre dimension after both loads."""
    return _snapshot_after_both_runs(spark, data_dir, "dim_genre")["dim_genre"]


def load_dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist dimension after both loads."""
    return _snapshot_after_both_runs(spark, data_dir, "dim_artist")["dim_artist"]


def load_dim_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 listener dimension after both loads."""
    return _snapshot_after_both_runs(spark, data_dir, "dim_listener")[
        "dim_listener"
    ].drop("version_no", "is_current")


def load_dim_listener_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listener dimension after both loads, ignoring case and trailing spaces in change detection."""
    _, star = _run_initial_and_incremental_loads(
        spark, data_dir, tables=["dim_listener"], collation=IGNORE_CASE
    )
    return star["dim_listener"].drop("version_no", "is_current")


def load_dim_listener_periodically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a point-in-time snapshot of the listeners every six months and return their versions.

    Unlike an edit log replay, these loads capture only the latest change between consecutive runs.
    """
    return _get_listener_versions(
        _snapshot_after_runs(spark, data_dir, "dim_listener", HALF_YEARLY_RUNS)
    )


def load_dim_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song dimension after both loads."""
    return _snapshot_after_both_runs(spark, data_dir, "dim_song")["dim_song"]


def load_dim_song_periodically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a point-in-time snapshot of the catalog every eight days and return the song dimension."""
    return _snapshot_after_runs(spark, data_dir, "dim_song", EIGHT_DAY_RUNS)["dim_song"]


def load_dim_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlist dimension after both loads."""
    return _snapshot_after_both_runs(spark, data_dir, "dim_playlist")["dim_playlist"]


def load_fact_playlist_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the synced playlist entries after both loads, with their source ids."""
    entries_df = lookups.get_entries_with_source_ids(
        _snapshot_after_both_runs(spark, data_dir, "fact_playlist_song")
    )
    return entries_df.select(
        "playlist_id", "song_id", "playlist_key", "song_key", "updated_dt"
    )


def load_fact_playlist_song_periodically(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Sync the playlist entries every eight days and return each with the time of the load that last inserted it."""
    entries_df = lookups.get_entries_with_source_ids(
        _snapshot_after_runs(spark, data_dir, "fact_playlist_song", EIGHT_DAY_RUNS)
    )
    return entries_df.select("playlist_id", "song_id", "updated_dt")


def load_fact_play_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play facts after both loads, with source ids and the start time of their listener version."""
    star = _snapshot_after_both_runs(spark, data_dir, "fact_play_history")
    plays_df = lookups.get_plays_with_source_ids(
        star, star["fact_play_history"], "from_dt AS version_from_dt"
    )
    return plays_df.select(
        "listener_id", "song_id", "play_date_key", "version_from_dt", "updated_dt"
    )


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the date dimension, spanning the first to the last loadable play."""
    calendar_df = build_play_calendar(Extracts(spark, data_dir)["play_history"])
    return TableStore(spark, new_scratch_path(spark, "warehouse")).save(
        "dim_date", calendar_df
    )


def listener_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listener dimension with a version for every logged profile change, and return the versions."""
    return _get_listener_versions(
        load_star(spark, data_dir, "dim_listener", with_history=True)
    )


@in_own_scope
def point_in_time_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play with the listener's name and email as of the play date."""
    inputs = Extracts(spark, data_dir)
    versions_df = materialize(
        history.listener_versions(inputs["listener"], inputs["listener_edits"])
    )
    return history.join_point_in_time_profile(inputs["play_history"], versions_df)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the play history, then to new plays from the feed."""
    inputs = Extracts(spark, data_dir)
    root = new_scratch_path(spark, "play-keys")
    assign_play_keys(spark, inputs["play_history"], root)
    return assign_play_keys(spark, deduplicate_plays(inputs["play_feed"]), root)


def daily_load_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed's nightly loads and count the loaded, late-arriving and pending plays per load date."""
    return catch_up(spark, data_dir, new_scratch_path(spark, "catch-up"))


def purge_genre_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge two genres' recent plays from both models and count removed and remaining plays per month."""
    source, star = _load_source_and_star(
        spark, Extracts(spark, data_dir), (PLAY_HISTORY, SONG), ["fact_play_history"]
    )
    purged_source, purged_star = maintenance.purge_genre_plays(
        spark, source.root, star.root, PURGED_GENRES, AS_OF
    )

    def get_play_months(tables: Tables, warehouse: Tables, is_after: bool) -> DataFrame:
        plays_df = tables["play_history"].withColumn(MONTH_KEY, month_key("play_date"))
        source_df = plays_df.selectExpr("'source' AS model", MONTH_KEY)
        warehouse_df = warehouse["fact_play_history"].selectExpr(
            "'warehouse' AS model", MONTH_KEY
        )
        return source_df.union(warehouse_df).withColumn("is_after", F.lit(is_after))

    return (
        get_play_months(source, star, False)
        .union(get_play_months(purged_source, purged_star, True))
        .groupBy("model", MONTH_KEY)
        .agg(
            F.expr("count_if(NOT is_after) AS before"),
            F.expr("count_if(is_after) AS remaining"),
        )
        .select(
            "model",
            month_label(MONTH_KEY).alias("month"),
            F.expr("before - remaining AS removed"),
            "remaining",
        )
    )


def get_lapsed_genres_after_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge two genres' recent plays and return the genres that each model then reports as lapsed."""
    source, star = _load_source_and_star(
        spark,
        Extracts(spark, data_dir),
        (PLAY_HISTORY, SONG, GENRE),
        ["fact_play_history"],
    )
    source, star = maintenance.purge_genre_plays(
        spark, source.root, star.root, PURGED_GENRES, AS_OF
    )
    metrics_by_model = {
        "source": SourceMetrics(source, AS_OF),
        "warehouse": WarehouseMetrics(star, AS_OF),
    }
    return union_all(
        metrics.lapsed_genres().selectExpr(f"'{model}' AS model", "*")
        for model, metrics in metrics_by_model.items()
    )


def erase_listeners_everywhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the closed accounts from both models, and count each table's removed and remaining rows."""
    inputs = Extracts(spark, data_dir)
    source, star = run_concurrently(
        spark,
        lambda: copy_source(spark, inputs),
        lambda: load_star(spark, inputs, *LOADED_TABLES, with_history=True),
    )
    closed_accounts_df = closed_accounts(inputs["listener_edits"])
    erased_source, erased_star = maintenance.erase_listeners(
        spark, source.root, star.root, closed_accounts_df
    )
    star_tables = (
        "dim_listener",
        "dim_playlist",
        "fact_playlist_song",
        "fact_play_history",
    )
    source_tables = (get_source_table_name(LOADED_TABLES[name]) for name in star_tables)
    counts_df = audit.count_rows(source, erased_source, source_tables).union(
        audit.count_rows(star, erased_star, star_tables)
    )
    return counts_df.selectExpr(
        "table_name", "rows_before - rows_after AS removed", "rows_after AS remaining"
    )


def reset_source_and_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a source and a warehouse, reset both, and count each table's rows before and after."""
    source, star = _load_source_and_star(
        spark, Extracts(spark, data_dir), SOURCE_TABLES, LOADED_TABLES
    )
    empty_source, empty_star = maintenance.reset(spark, source.root, star.root)
    return union_all(
        [
            audit.count_rows(source, empty_source, list(source)),
            audit.count_rows(star, empty_star, LOADED_TABLES),
        ]
    )


def load_star(
    spark: SparkSession, inputs: str | Tables, *tables: str, with_history: bool = False
) -> Snapshot:
    """Load only ``tables`` and their dimensions into a new warehouse, for a plan to query."""
    root = new_scratch_path(spark, "warehouse")
    return load_warehouse(
        spark,
        inputs,
        root,
        FIRST_RUN,
        tables=tables,
        replay_history=with_history,
        keys=KeyPolicy.TRUST,
    ).loaded()


def _get_listener_versions(star: Tables) -> DataFrame:
    columns = (
        "version_no",
        "listener_name",
        "email",
        "created_date",
        "from_dt",
        "to_dt",
    )
    return lookups.get_key_map(star, "listener", *columns).drop("listener_key")


def _run_initial_and_incremental_loads(
    spark: SparkSession, data_dir: str, **options: object
) -> tuple[Snapshot, Snapshot]:
    inputs = Extracts(spark, data_dir)
    load = partial(
        load_warehouse, spark, warehouse=new_scratch_path(spark, "warehouse"), **options
    )
    return (
        load(inputs, run_at=FIRST_RUN).loaded(),
        load(build_current_source(inputs), run_at=SECOND_RUN).loaded(),
    )


def _snapshot_after_both_runs(
    spark: SparkSession, data_dir: str, table: str
) -> Snapshot:
    return _run_initial_and_incremental_loads(
        spark, data_dir, tables=[table], keys=KeyPolicy.MERGE_COPIES
    )[1]


def _snapshot_after_runs(
    spark: SparkSession, data_dir: str, table: str, runs: Iterable[datetime]
) -> Snapshot:
    inputs = Extracts(spark, data_dir)
    root = new_scratch_path(spark, "warehouse")

    def read_as_of(run_at: datetime, table_name: str) -> DataFrame:
        df = inputs[table_name]
        return (
            df.where(F.col("edited_at") < timestamp_ntz_literal(run_at))
            if "edited_at" in df.columns
            else df
        )

    for run_at in runs:
        source = build_current_source(
            LazyViews(INPUT_TABLES, partial(read_as_of, run_at))
        )
        load_warehouse(
            spark, source, root, run_at, tables=[table], keys=KeyPolicy.MERGE_COPIES
        ).loaded()
    return TableStore(spark, root).snapshot()


def _load_source_and_star(
    spark: SparkSession,
    inputs: Tables,
    source_tables: tuple[Table, ...],
    star_tables: Iterable[str],
) -> list[Snapshot]:
    return run_concurrently(
        spark,
        lambda: copy_source(spark, inputs, source_tables),
        lambda: load_star(spark, inputs, *star_tables),
    )
