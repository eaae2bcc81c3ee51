"""Rebuild SCD Type 2 listener history from the profile edit log."""

from pyspark.sql import DataFrame

from playmart.operators.scd import replay_versions
from playmart.operators.temporal import join_version_on_day
from playmart.sources.model import EDIT_ORDER, PLAY_KEY_COLUMNS
from playmart.warehouse.calendar import is_loadable
from playmart.warehouse.schema import UNKNOWN

PROFILE_COLUMNS = ["listener_name", "email"]
"""Tracked columns. A change to any of them creates a new listener version."""


def fill_unknown_profile(listeners: DataFrame) -> DataFrame:
    """Replace null names and emails with 'Unknown' in listeners or listener edits."""
    return listeners.fillna(UNKNOWN, PROFILE_COLUMNS)


def listener_versions(listeners: DataFrame, listener_edits: DataFrame) -> DataFrame:
    """Return every version of every listener. Deleting an account doesn't expire its last version."""
    upserts = fill_unknown_profile(listener_edits.where("NOT is_delete"))
    return replay_versions(
        fill_unknown_profile(listeners),
        upserts,
        "listener_id",
        PROFILE_COLUMNS,
        EDIT_ORDER,
    )


def join_point_in_time_profile(
    play_history: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return each loadable play with its listener's name and email as of the start of the play date."""
    profiles = versions.select(
        "listener_id", *PROFILE_COLUMNS, "version_no", "from_dt", "to_dt"
    )
    plays = play_history.where(is_loadable("play_date"))
    return join_version_on_day(plays, profiles, "listener_id", "play_date").select(
        *PLAY_KEY_COLUMNS, *PROFILE_COLUMNS
    )
