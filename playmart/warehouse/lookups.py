"""Map between the fact tables' surrogate keys and source ids."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import map_concurrently
from playmart.functions.dates import date_from_key, date_key, timestamp_ntz_literal
from playmart.operators.relational import map_ids_by_block
from playmart.operators.skipping import semi_join_batch
from playmart.operators.temporal import join_version_on_day
from playmart.scratch import materialize
from playmart.sources.model import PLAY_KEY_COLUMNS
from playmart.sources.store import Snapshot
from playmart.sources.table import MONTH_KEY, Tables
from playmart.warehouse.calendar import is_loadable
from playmart.warehouse.schema import UNKNOWN_ID

LARGE_DIMENSION = 100_000
"""Key count above which joins between a dimension and a fact table use a shuffle hash join."""


def get_key_map(warehouse: Tables, entity: str, *extra_columns: str) -> DataFrame:
    """Return a dimension's ``<entity>_id``, ``<entity>_key`` and ``extra_columns``, excluding the Unknown member."""
    members = warehouse[f"dim_{entity}"].where(f"{entity}_key != {UNKNOWN_ID}")
    return members.selectExpr(
        f"source_{entity}_id AS {entity}_id", f"{entity}_key", *extra_columns
    )


def last_key_mark_name(entity: str) -> str:
    """Return the name of the warehouse metadata entry that stores a dimension's ``last_key``."""
    return f"dim_{entity}.last_key"


def last_key(warehouse: Snapshot, entity: str) -> int:
    """Return the highest surrogate key ever assigned in a dimension, even if its row has since been deleted."""
    return warehouse.marks.get(last_key_mark_name(entity), UNKNOWN_ID)


def get_key_map_for_fact_join(
    warehouse: Tables, entity: str, *extra_columns: str
) -> DataFrame:
    """Return ``get_key_map``, with a shuffle hash hint if large, so Spark doesn't sort and spill the much larger facts."""
    keys = get_key_map(warehouse, entity, *extra_columns)
    return keys.hint("shuffle_hash") if _is_large_dimension(warehouse, entity) else keys


def with_surrogate_key(warehouse: Tables, df: DataFrame, entity: str) -> DataFrame:
    """Look up ``<entity>_key`` by ``<entity>_id`` in a dimension with one row per member."""
    return _translate_keys(warehouse, df, entity, f"{entity}_id", f"{entity}_key")


def with_source_id(warehouse: Tables, facts: DataFrame, entity: str) -> DataFrame:
    """Look up ``<entity>_id`` by ``<entity>_key``."""
    return _translate_keys(warehouse, facts, entity, f"{entity}_key", f"{entity}_id")


def map_amounts_to_source_ids(
    warehouse: Tables, df: DataFrame, entity: str, measure: str
) -> DataFrame:
    """Replace ``<entity>_key`` with ``<entity>_id`` in a DataFrame whose ``measure`` column will be summed.

    If a regular join is needed, ``measure`` is pre-aggregated by all other columns before the join.
    """
    join_key = f"{entity}_key"
    mapped = _try_translate_by_blocks(warehouse, df, entity, join_key, f"{entity}_id")
    if mapped is None:
        totals = df.groupBy(*df.drop(measure).columns).agg(
            F.sum(measure).alias(measure)
        )
        mapped = totals.join(get_key_map_for_fact_join(warehouse, entity), join_key)
    return mapped.drop(join_key)


def _translate_keys(
    warehouse: Tables, df: DataFrame, entity: str, join_key: str, output_column: str
) -> DataFrame:
    mapped = _try_translate_by_blocks(warehouse, df, entity, join_key, output_column)
    return (
        df.join(get_key_map_for_fact_join(warehouse, entity), join_key)
        if mapped is None
        else mapped
    )


def _try_translate_by_blocks(
    warehouse: Tables, df: DataFrame, entity: str, join_key: str, output_column: str
) -> DataFrame | None:
    return (
        map_ids_by_block(df, get_key_map(warehouse, entity), join_key, output_column)
        if _is_large_dimension(warehouse, entity)
        else None
    )


def _is_large_dimension(warehouse: Tables, entity: str) -> bool:
    return (
        isinstance(warehouse, Snapshot)
        and last_key(warehouse, entity) > LARGE_DIMENSION
    )


def prune_dimensions(warehouse: Snapshot, batch: DataFrame) -> Tables:
    """Filter the listener and song dimensions to the members in a small batch to avoid shuffling them."""

    def prune_dimension(entity: str) -> DataFrame:
        ids = batch.selectExpr(
            f"{entity}_id AS source_{entity}_id",
            "explode(array(true, false)) AS is_current",
        )
        return materialize(
            semi_join_batch(
                warehouse.read_near(f"dim_{entity}", ids), ids, f"source_{entity}_id"
            )
        )

    listeners, songs = map_concurrently(
        batch.sparkSession, prune_dimension, ("listener", "song")
    )
    return {"dim_listener": listeners, "dim_song": songs}


def get_entries_with_source_ids(warehouse: Tables) -> DataFrame:
    """Return the playlist fact table with ``playlist_id`` and ``song_id`` added."""
    entries = warehouse["fact_playlist_song"].join(
        get_key_map(warehouse, "playlist"), "playlist_key"
    )
    return entries.join(get_key_map(warehouse, "song"), "song_key")


def get_plays_with_source_ids(
    warehouse: Tables, facts: DataFrame, *version_columns: str
) -> DataFrame:
    """Return play ``facts`` with ``listener_id``, ``song_id``, ``play_date`` and the listener's ``version_columns``."""
    plays = with_source_id(warehouse, facts, "song")
    if version_columns:
        plays = plays.join(
            get_key_map_for_fact_join(warehouse, "listener", *version_columns),
            "listener_key",
        )
    else:
        plays = with_source_id(warehouse, plays, "listener")
    return plays.withColumn("play_date", date_from_key("play_date_key"))


def find_unloaded_plays(
    warehouse: Tables, batch: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return the plays in a small ``batch`` that are not in ``facts`` under any version of their listener.

    The facts are filtered to the batch's songs and dates before their keys are mapped to source ids.
    """
    song_dates = batch.select(
        "song_id", date_key("play_date").alias("play_date_key")
    ).distinct()
    batch_keys = materialize(
        song_dates.join(get_key_map(warehouse, "song"), "song_id").drop("song_id")
    )
    candidate_facts = facts.join(batch_keys, ["song_key", "play_date_key"], "left_semi")
    return batch.join(
        get_plays_with_source_ids(warehouse, candidate_facts),
        PLAY_KEY_COLUMNS,
        "left_anti",
    )


def play_facts(warehouse: Tables, plays: DataFrame, run_at: datetime) -> DataFrame:
    """Build fact rows keyed by song, date and the listener version valid at the start of the play date.

    Plays outside the supported date range, or whose listener or song isn't loaded, are dropped.
    """
    keyed_plays = with_surrogate_key(
        warehouse,
        _with_version_key(warehouse, plays.where(is_loadable("play_date"))),
        "song",
    )
    return build_play_facts(
        keyed_plays.select(
            "listener_key", "song_key", date_key("play_date").alias("play_date_key")
        ),
        run_at,
    )


def _with_version_key(warehouse: Tables, plays: DataFrame) -> DataFrame:
    """Add the point-in-time ``listener_key`` to loadable plays.

    A listener with a single version has the same key for the entire supported date range. With a large dimension,
    only the plays of multi-version listeners are therefore shuffled; the rest are mapped without a shuffle.
    """
    versions = get_key_map(
        warehouse, "listener", "version_no", "is_current", "from_dt", "to_dt"
    )
    if not _is_large_dimension(warehouse, "listener"):
        return join_version_on_day(plays, versions, "listener_id", "play_date")
    if versions.where("version_no > 1").isEmpty():
        return with_surrogate_key(warehouse, plays, "listener")

    def map_listener_keys(version_filter: str) -> DataFrame | None:
        return map_ids_by_block(
            plays, versions.where(version_filter), "listener_id", "listener_key"
        )

    single_version_filter = "version_no = 1 AND is_current"
    multi_version_filter = "version_no = 1 AND NOT is_current"
    single_version_plays, multi_version_plays = map_concurrently(
        plays.sparkSession,
        map_listener_keys,
        (single_version_filter, multi_version_filter),
    )
    if single_version_plays is None or multi_version_plays is None:
        return join_version_on_day(
            plays, versions, "listener_id", "play_date", hashed=True
        )
    multi_version_history = versions.where(f"NOT ({single_version_filter})")
    resolved_plays = join_version_on_day(
        multi_version_plays.drop("listener_key"),
        multi_version_history,
        "listener_id",
        "play_date",
        hashed=True,
    )
    return single_version_plays.union(
        resolved_plays.select(*single_version_plays.columns)
    )


def build_play_facts(keys: DataFrame, run_at: datetime) -> DataFrame:
    """Build fact rows from the listener, song and date ``keys`` by adding ``updated_dt`` and the month key."""
    return keys.withColumns(
        {"updated_dt": timestamp_ntz_literal(run_at), MONTH_KEY: fact_month_key()}
    )


def fact_month_key() -> Column:
    """Return the month (``yyyyMM``) of ``play_date_key``."""
    return F.expr("int(play_date_key div 100)")
