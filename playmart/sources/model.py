"""The seven normalized source tables, and the logs and raw inputs that change them."""

from playmart.sources.table import Table

MAX_TEXT_LENGTH = 100

GENRE = Table(
    "genre",
    {"genre_id": "bigint", "genre_name": "string"},
    key=("genre_id",),
    required=("genre_name",),
    unique=("genre_name",),
    bucketed_by=("genre_id",),
    buckets=1,
)
ARTIST = Table(
    "artist",
    {"artist_id": "bigint", "artist_name": "string"},
    key=("artist_id",),
    required=("artist_name",),
    unique=("artist_name",),
    bucketed_by=("artist_id",),
)
SONG = Table(
    "song",
    {
        "song_id": "bigint",
        "song_name": "string",
        "artist_id": "bigint",
        "genre_id": "bigint",
    },
    key=("song_id",),
    unique=("song_name", "artist_id"),
    parents={"artist_id": "artist", "genre_id": "genre"},
    bucketed_by=("song_id",),
)
LISTENER = Table(
    "listener",
    {
        "listener_id": "bigint",
        "listener_name": "string",
        "email": "string",
        "created_date": "date",
    },
    key=("listener_id",),
    required=("created_date",),
    unique=("listener_name", "email"),
    bucketed_by=("listener_id",),
)
PLAYLIST = Table(
    "playlist",
    {"playlist_id": "bigint", "playlist_name": "string", "listener_id": "bigint"},
    key=("playlist_id",),
    unique=("playlist_name", "listener_id"),
    parents={"listener_id": "listener"},
    bucketed_by=("playlist_id",),
)
PLAYLIST_SONG = Table(
    "playlist_song",
    {"playlist_id": "bigint", "song_id": "bigint"},
    key=("playlist_id", "song_id"),
    parents={"playlist_id": "playlist", "song_id": "song"},
    bucketed_by=("playlist_id", "song_id"),
)
PLAY_HISTORY = Table(
    "play_history",
    {"listener_id": "bigint", "song_id": "bigint", "play_date": "date"},
    key=("listener_id", "song_id", "play_date"),
    parents={"listener_id": "listener", "song_id": "song"},
    dated_by="play_date",
)

SOURCE_TABLES = (GENRE, ARTIST, SONG, LISTENER, PLAYLIST, PLAYLIST_SONG, PLAY_HISTORY)

DEPENDENCY_LEVELS = (
    (GENRE, ARTIST, LISTENER),
    (SONG, PLAYLIST),
    (PLAYLIST_SONG, PLAY_HISTORY),
)
"""Tables in the same level are independent of each other, and their parent tables are all in earlier levels."""

PLAY_KEY_COLUMNS = list(PLAY_HISTORY.key)
"""The composite key of a play: listener, song and date. Repeat listens on the same day count as one play."""

_EDIT_COLUMNS = {
    "edit_id": "bigint",
    "edited_at": "timestamp_ntz",
    "is_delete": "boolean",
}
_ENTITY_ID_COLUMNS = dict.fromkeys(
    ("genre_id", "artist_id", "song_id", "listener_id", "playlist_id"), "bigint"
)

EDIT_ORDER = ("edited_at", "edit_id")
"""The order in which edits are applied, regardless of arrival order."""

LISTENER_EDITS = Table("listener_edits", {**_EDIT_COLUMNS, **LISTENER.columns})
CATALOG_EDITS = Table(
    "catalog_edits",
    {
        **_EDIT_COLUMNS,
        "entity": "string",
        **_ENTITY_ID_COLUMNS,
        "entity_name": "string",
    },
)
ENTRY_EDITS = Table("entry_edits", {**_EDIT_COLUMNS, **PLAYLIST_SONG.columns})
EDIT_LOGS = (LISTENER_EDITS, CATALOG_EDITS, ENTRY_EDITS)

PLAY_FEED = Table(
    "play_feed",
    {
        "event_id": "bigint",
        "listener_id": "bigint",
        "song_id": "bigint",
        "played_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
)
IMPORT_ROWS = Table(
    "import_rows",
    {
        "row_id": "bigint",
        "entity": "string",
        **_ENTITY_ID_COLUMNS,
        "entity_name": "string",
        "email": "string",
        "entity_date": "date",
    },
    key=("row_id",),
)

# Free trials are separate from the source tables and are excluded from all loads, edit logs and metrics.
TRIAL_TABLES = (
    Table("trial_listener", LISTENER.columns, LISTENER.key),
    Table("trial_plays", PLAY_HISTORY.columns),
)

INPUT_TABLES = {
    table.name: table
    for table in (*SOURCE_TABLES, *EDIT_LOGS, PLAY_FEED, IMPORT_ROWS, *TRIAL_TABLES)
}


def define_applied_edits_table(table: Table) -> Table:
    """Define the table in which a source store tracks the latest edit applied to each key of ``table``."""
    column_types = {**table.columns, **_EDIT_COLUMNS}
    columns = {name: column_types[name] for name in table.key + EDIT_ORDER}
    return Table(
        f"{table.name}_applied_edits",
        columns,
        bucketed_by=table.key,
        buckets=table.buckets,
    )
