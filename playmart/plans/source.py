"""Plans that build, update and validate the source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.ingest import merging, repairs, sandbox
from playmart.ingest.build import build_source, profile_tables
from playmart.ingest.bulk_import import import_batch
from playmart.ingest.checked_edits import apply_validated_edits
from playmart.ingest.edit_logs import (
    EDITED_TABLES,
    apply_edit_logs,
    build_current_source,
)
from playmart.ingest.play_feed import ingest_plays, retry_quarantine
from playmart.operators.collation import IGNORE_CASE, IGNORE_CASE_AND_ACCENTS
from playmart.quality import imports, rules
from playmart.quality.audit import count_changes
from playmart.scratch import new_scratch_path
from playmart.sources.extracts import Extracts
from playmart.sources.keys import KeyPolicy
from playmart.sources.model import LISTENER, PLAY_HISTORY, SONG, SOURCE_TABLES
from playmart.sources.store import Snapshot, TableStore
from playmart.sources.table import Table, Tables


def source_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven source tables and profile each stored column."""
    return profile_tables(
        build_source(spark, data_dir, new_scratch_path(spark, "source"))
    )


def source_import_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bulk import into a copy of the source and return each row's validation result."""
    inputs = Extracts(spark, data_dir)
    source = copy_source(spark, inputs)
    return import_batch(spark, inputs["import_rows"], source.root).select(
        "row_id", "entity", "verdict"
    )


def source_import_batch_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bulk import into a copy of the source, ignoring case and trailing spaces in name uniqueness checks."""
    inputs = Extracts(spark, data_dir)
    validated_df = import_batch(
        spark, inputs["import_rows"], copy_source(spark, inputs).root, IGNORE_CASE
    )
    return validated_df.select("row_id", "entity", "verdict")


def source_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edit logs to a copy of the source and count the changes per table."""
    before = copy_source(spark, data_dir, EDITED_TABLES)
    return count_changes(
        before, apply_edit_logs(spark, data_dir, before.root), EDITED_TABLES
    )


def source_apply_checked_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edit logs to a copy of the source, enforcing all constraints, and return each edit's result."""
    return apply_validated_edits(spark, data_dir, copy_source(spark, data_dir).root)


def source_merge_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bulk import into a copy of the source by name and return each row's merge result and source ID."""
    inputs = Extracts(spark, data_dir)
    source = copy_source(
        spark, inputs, [table for table in SOURCE_TABLES if table.unique]
    )
    return merging.merge_by_name(spark, inputs["import_rows"], source.root)


def source_merge_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rows with near-duplicate names in a copy of the source and count the changes per table."""
    return merging.merge_duplicate_names(spark, copy_source(spark, data_dir).root)


def source_ingest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the play feed into a copy of the play history and count events per day and verdict."""
    inputs = Extracts(spark, data_dir)
    source = copy_source(spark, inputs, (PLAY_HISTORY, LISTENER, SONG))
    return ingest_plays(spark, inputs["play_feed"], source.root)


def retry_quarantined_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, apply listener and song edits, then retry quarantined plays and count the new verdicts."""
    inputs = Extracts(spark, data_dir)
    source_root = copy_source(spark, inputs, (PLAY_HISTORY, LISTENER, SONG)).root
    ingest_plays(spark, inputs["play_feed"], source_root)
    apply_edit_logs(spark, inputs, source_root, (LISTENER, SONG))
    return retry_quarantine(spark, source_root)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the NOT NULL violations in the bulk import."""
    return imports.find_missing_values(Extracts(spark, data_dir)["import_rows"])


def check_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bulk import's names and emails that are blank or too long."""
    return imports.bad_text(Extracts(spark, data_dir)["import_rows"])


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the primary keys that would be duplicated after the bulk import."""
    inputs = Extracts(spark, data_dir)
    return imports.find_duplicate_keys(inputs, inputs["import_rows"])


def check_unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names that would not be unique after the bulk import."""
    inputs = Extracts(spark, data_dir)
    return imports.find_duplicate_names(inputs, inputs["import_rows"])


def check_unique_names_ignoring_accents(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """List the names that would not be unique under a collation that ignores accents, case and trailing spaces."""
    inputs = Extracts(spark, data_dir)
    return imports.find_duplicate_names(
        inputs, inputs["import_rows"], IGNORE_CASE_AND_ACCENTS
    )


def check_lookalike_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names that would differ only in case or trailing spaces after the bulk import."""
    inputs = Extracts(spark, data_dir)
    return imports.find_collation_conflicts(inputs, inputs["import_rows"])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign keys in the source and the bulk import that have no parent row."""
    inputs = Extracts(spark, data_dir)
    return imports.find_foreign_key_violations(inputs, inputs["import_rows"])


def check_edited_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each constraint after applying the edit logs and play feed without validation."""
    return rules.check_source(
        copy_source(spark, build_current_source(Extracts(spark, data_dir)))
    )


def insert_songs_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the imported songs whose (name, artist) pair is new and save the song table."""
    inputs = Extracts(spark, data_dir)
    return _save_table(
        "song",
        repairs.add_new_songs(inputs["song"], inputs["artist"], inputs["import_rows"]),
    )


def update_listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize names and emails and save the listener table."""
    return _save_table(
        "listener", repairs.tidy_profiles(Extracts(spark, data_dir)["listener"])
    )


def mask_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out the names and emails of closed accounts and save the listener table."""
    inputs = Extracts(spark, data_dir)
    return _save_table(
        "listener",
        repairs.mask_closed_accounts(inputs["listener"], inputs["listener_edits"]),
    )


def copy_genre_from_donor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing genres from the artist's most played song that has one and save the song table."""
    inputs = Extracts(spark, data_dir)
    return _save_table(
        "song", repairs.fill_missing_genres(inputs["song"], inputs["play_history"])
    )


def pseudonymize_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listeners with pseudonymized names and emails."""
    return sandbox.pseudonymize_listeners(Extracts(spark, data_dir)["listener"])


def sample_plays_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% sample of plays, stratified by song."""
    return sandbox.sample_plays(Extracts(spark, data_dir)["play_history"])


def assign_random_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listener one uniformly sampled song."""
    inputs = Extracts(spark, data_dir)
    return sandbox.assign_random_song(inputs["listener"], inputs["song"])


def copy_source(
    spark: SparkSession, inputs: str | Tables, tables: Sequence[Table] = SOURCE_TABLES
) -> Snapshot:
    """Copy ``tables`` unchanged into a new source store that a plan can modify."""
    return build_source(
        spark, inputs, new_scratch_path(spark, "source"), tables, KeyPolicy.TRUST
    )


def _save_table(name: str, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return TableStore(spark, new_scratch_path(spark, "source")).save(name, df)
