"""Load the five dimensions. Each loader writes its table within an open warehouse transaction."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.errors import InputRefused
from playmart.functions.dates import timestamp_ntz_literal
from playmart.operators.ordering import KeySequence
from playmart.operators.scd import DimensionMerge
from playmart.scratch import materialize
from playmart.sources.rewrite import rewrite_buckets
from playmart.sources.store import Transaction
from playmart.sources.table import Table
from playmart.warehouse import schema
from playmart.warehouse.history import (
    PROFILE_COLUMNS,
    listener_versions,
    fill_unknown_profile,
)
from playmart.warehouse.lookups import last_key_mark_name, last_key
from playmart.warehouse.run import LoadRun
from playmart.warehouse.schema import UNKNOWN, UNKNOWN_ID


def load_genres(warehouse: Transaction, run: LoadRun) -> None:
    """Upsert genres, overwriting changed names (SCD Type 1)."""
    _merge_scd1(warehouse, run, schema.DIM_GENRE, _members(run, "genre"))


def load_artists(warehouse: Transaction, run: LoadRun) -> None:
    """Upsert artists, overwriting changed names (SCD Type 1)."""
    _merge_scd1(warehouse, run, schema.DIM_ARTIST, _members(run, "artist"))


def load_songs(warehouse: Transaction, run: LoadRun) -> None:
    """Upsert songs with denormalized artist and genre names, so that renames cascade."""
    songs = lookup_or_unknown(_members(run, "song"), warehouse["dim_artist"], "artist")
    _merge_scd1(
        warehouse,
        run,
        schema.DIM_SONG,
        lookup_or_unknown(songs, warehouse["dim_genre"], "genre"),
    )


def load_playlists(warehouse: Transaction, run: LoadRun) -> None:
    """Upsert playlists, denormalizing the owner's current name."""
    owners = warehouse["dim_listener"].where("is_current")
    _merge_scd1(
        warehouse,
        run,
        schema.DIM_PLAYLIST,
        lookup_or_unknown(_members(run, "playlist"), owners, "listener"),
    )


def load_listeners(warehouse: Transaction, run: LoadRun) -> None:
    """Insert a version for each listener who is new or whose name or email changed (SCD Type 2).

    Only current versions are read. Expired versions are moved to history in the same write.
    """
    dimension = schema.DIM_LISTENER
    listeners = fill_unknown_profile(_members(run, "listener"))
    with _dimension_merge_context(warehouse, run, dimension) as merge:
        if run.replay_history:
            _create_dimension(
                warehouse,
                dimension,
                _replay_listener_history(warehouse, run, merge.keys),
            )
        elif dimension.name not in warehouse:
            _create_dimension(warehouse, dimension, merge.first_versions(listeners))
        else:
            current_partitions = {
                part
                for part in warehouse.partitions(dimension.name)
                if part.startswith("is_current=true")
            }
            with warehouse.read_bucketed(
                dimension.name, current_partitions
            ) as existing:
                changes = materialize(
                    merge.changes(existing, listeners, PROFILE_COLUMNS)
                )
            if affected_partitions := warehouse.partitions_of(
                dimension.name, changes.selectExpr("*", "true AS is_current")
            ):
                rewrite_buckets(
                    warehouse,
                    dimension.name,
                    affected_partitions,
                    changes,
                    merge.add_versions(changes),
                )


def reset_dimension(warehouse: Transaction, dimension: Table) -> None:
    """Truncate a dimension to its Unknown member and restart its surrogate keys at 1."""
    _create_dimension(warehouse, dimension, dimension.empty(warehouse.spark))
    warehouse.marks.pop(
        last_key_mark_name(schema.get_source_table_name(dimension)), None
    )


def lookup_or_unknown(df: DataFrame, dimension: DataFrame, entity: str) -> DataFrame:
    """Replace ``<entity>_id`` with the dimension's ``source_<entity>_id`` and ``<entity>_name``.

    A null id matches the Unknown member. An id missing from the dimension yields nulls.
    """
    join_condition = F.expr(f"coalesce({entity}_id, {UNKNOWN_ID}) = source_{entity}_id")
    return df.join(
        dimension.select(f"source_{entity}_id", f"{entity}_name"),
        join_condition,
        "left",
    ).drop(f"{entity}_id")


def _replay_listener_history(
    warehouse: Transaction, run: LoadRun, keys: KeySequence
) -> DataFrame:
    if warehouse.has_files("fact_play_history"):
        raise InputRefused(
            "history can't be replayed once stored plays point at listener versions"
        )
    versions = listener_versions(run.source["listener"], run.source["listener_edits"])
    keyed_versions = keys.issue(versions, ["listener_id", "version_no"])
    return keyed_versions.withColumnRenamed(
        "listener_id", "source_listener_id"
    ).withColumn("updated_dt", timestamp_ntz_literal(run.at))


def _members(run: LoadRun, entity: str) -> DataFrame:
    renamed = run.source[entity].withColumnRenamed(
        f"{entity}_id", f"source_{entity}_id"
    )
    return renamed.fillna(UNKNOWN, [f"{entity}_name"])


@contextmanager
def _dimension_merge_context(
    warehouse: Transaction, run: LoadRun, dimension: Table
) -> Iterator[DimensionMerge]:
    """Yield a ``DimensionMerge``. Its surrogate key high-water mark is committed together with the rows."""
    entity = schema.get_source_table_name(dimension)
    natural_key = f"source_{entity}_id"
    keys = (
        None
        if dimension.key == (natural_key,)
        else KeySequence(dimension.key[0], last_key(warehouse, entity))
    )
    yield DimensionMerge(natural_key, keys, run.at, run.collation)
    if keys:
        warehouse.marks[last_key_mark_name(entity)] = keys.last


def _merge_scd1(
    warehouse: Transaction, run: LoadRun, dimension: Table, members: DataFrame
) -> None:
    with _dimension_merge_context(warehouse, run, dimension) as merge:
        if dimension.name not in warehouse:
            _create_dimension(warehouse, dimension, merge.new_rows(members))
            return
        with warehouse.read_bucketed(dimension.name) as existing:
            changes = materialize(merge.changes(existing, members, members.columns))
        if affected_partitions := warehouse.partitions_of(dimension.name, changes):
            rewrite_buckets(
                warehouse,
                dimension.name,
                affected_partitions,
                changes,
                merge.overwrite(changes),
            )


def _create_dimension(
    warehouse: Transaction, dimension: Table, members: DataFrame
) -> None:
    warehouse.create(dimension)
    warehouse.append(
        dimension.name,
        members.unionByName(schema.build_unknown_member(warehouse.spark, dimension)),
    )
