"""DuckDB subqueries and predicates shared by the plans' reference queries."""

IN_LOADABLE_RANGE = "between date '2000-01-01' and date '2079-01-01'"
PURGED = "(play_date >= date '2025-05-15' and song_id in (select song_id from song where genre_id in (10, 15)))"

FACTS = f"""(
    select * from play_history
    semi join listener using (listener_id)
    semi join song using (song_id)
    where play_date {IN_LOADABLE_RANGE})"""

FEED_PLAYS = """(
    select distinct listener_id, song_id, played_at::date as play_date from play_feed
    where listener_id is not null and song_id is not null and played_at is not null)"""

LISTENER_STATES = """(
    select listener_id, coalesce(listener_name, 'Unknown') as listener_name, coalesce(email, 'Unknown') as email,
           created_date, date_trunc('minute', edited_at + interval 30 second) as effective,
           row_number() over (partition by listener_id order by edited_at nulls first, edit_id) as step
    from (from listener union all by name from listener_edits where not is_delete))"""

LISTENER_VERSIONS = f"""(
    select listener_id, (row_number() over history)::int as version_no, listener_name, email, created_date,
           if(step = 1, timestamp '2000-01-01', effective) as from_dt,
           coalesce(lead(effective) over history - interval 1 minute, timestamp '2079-01-01') as to_dt
    from (from {LISTENER_STATES}
          qualify (listener_name, email) is distinct from
                  lag((listener_name, email)) over (partition by listener_id order by step))
    window history as (partition by listener_id order by step))"""


def latest_edits_sql(edit_log: str, key: str) -> str:
    """Return SQL that selects the latest edit for each key."""
    return f"(from {edit_log} qualify row_number() over (partition by {key} order by edited_at desc, edit_id desc) = 1)"


def _apply_edits_sql(table: str, edit_log: str, key: str, columns: str) -> str:
    edits = latest_edits_sql(edit_log, key)
    return f"(from {table} anti join {edits} using ({key}) union all select {columns} from {edits} where not is_delete)"


def _apply_catalog_edits_sql(table: str, *foreign_keys: str) -> str:
    edit_log = (
        f"(from catalog_edits where entity = '{table}' and {table}_id is not null)"
    )
    return _apply_edits_sql(
        table,
        edit_log,
        f"{table}_id",
        ", ".join([f"{table}_id", "entity_name", *foreign_keys]),
    )


EDITED = {
    "genre": _apply_catalog_edits_sql("genre"),
    "artist": _apply_catalog_edits_sql("artist"),
    "song": _apply_catalog_edits_sql("song", "artist_id", "genre_id"),
    "playlist": _apply_catalog_edits_sql("playlist", "listener_id"),
    "listener": _apply_edits_sql(
        "listener",
        "listener_edits",
        "listener_id",
        "listener_id, listener_name, email, created_date",
    ),
    "playlist_song": _apply_edits_sql(
        "playlist_song", "entry_edits", "playlist_id, song_id", "playlist_id, song_id"
    ),
}
