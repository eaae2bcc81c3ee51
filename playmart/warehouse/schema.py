"""The star schema: five entity dimensions, a date dimension and two factless fact tables.

Mutable tables are bucketed by natural key, so a load can detect changes without shuffling the stored rows and
rewrite only the affected buckets. Expired listener versions are immutable, so they are stored separately from
the current versions and are append-only.
"""

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.scd import HISTORY_END, HISTORY_START
from playmart.sources.table import MONTH_KEY, Table

# ID, key and label of each dimension's unknown member, the row that null references map to.
UNKNOWN_ID = 0
UNKNOWN = "Unknown"

# Plays can only be loaded within the date range covered by the listener SCD history.
FIRST_DAY = HISTORY_START.date()
LAST_DAY = HISTORY_END.date()

_AUDIT_COLUMNS = {"updated_dt": "timestamp_ntz"}
_GENRE_COLUMNS = {"source_genre_id": "bigint", "genre_name": "string"}
_ARTIST_COLUMNS = {"source_artist_id": "bigint", "artist_name": "string"}
_LISTENER_COLUMNS = {"source_listener_id": "bigint", "listener_name": "string"}

DIM_GENRE = Table(
    "dim_genre",
    {**_GENRE_COLUMNS, **_AUDIT_COLUMNS},
    key=("source_genre_id",),
    bucketed_by=("source_genre_id",),
    buckets=1,
)
DIM_ARTIST = Table(
    "dim_artist",
    {**_ARTIST_COLUMNS, **_AUDIT_COLUMNS},
    key=("source_artist_id",),
    bucketed_by=("source_artist_id",),
)
DIM_LISTENER = Table(
    "dim_listener",
    {
        "listener_key": "bigint",
        **_LISTENER_COLUMNS,
        "email": "string",
        "created_date": "date",
        "version_no": "int",
        "is_current": "boolean",
        "from_dt": "timestamp_ntz",
        "to_dt": "timestamp_ntz",
        **_AUDIT_COLUMNS,
    },
    key=("listener_key",),
    unique=("source_listener_id", "version_no"),
    split_by="is_current",
    bucketed_by=("source_listener_id",),
)
DIM_SONG = Table(
    "dim_song",
    {
        "song_key": "bigint",
        "source_song_id": "bigint",
        "song_name": "string",
        **_ARTIST_COLUMNS,
        **_GENRE_COLUMNS,
        **_AUDIT_COLUMNS,
    },
    key=("song_key",),
    unique=("source_song_id",),
    parents={"source_artist_id": "dim_artist", "source_genre_id": "dim_genre"},
    bucketed_by=("source_song_id",),
)
DIM_PLAYLIST = Table(
    "dim_playlist",
    {
        "playlist_key": "bigint",
        "source_playlist_id": "bigint",
        "playlist_name": "string",
        **_LISTENER_COLUMNS,
        **_AUDIT_COLUMNS,
    },
    key=("playlist_key",),
    unique=("source_playlist_id",),
    parents={"source_listener_id": "dim_listener"},
    bucketed_by=("source_playlist_id",),
)
DIM_DATE = Table(
    "dim_date",
    {"date_key": "int", "full_date": "date", "year": "int", "month": "int"},
    key=("date_key",),
)
FACT_PLAYLIST_SONG = Table(
    "fact_playlist_song",
    {"playlist_key": "bigint", "song_key": "bigint", **_AUDIT_COLUMNS},
    key=("playlist_key", "song_key"),
    parents={"playlist_key": "dim_playlist", "song_key": "dim_song"},
    bucketed_by=("playlist_key", "song_key"),
)
FACT_PLAY_HISTORY = Table(
    "fact_play_history",
    {
        "listener_key": "bigint",
        "song_key": "bigint",
        "play_date_key": "int",
        **_AUDIT_COLUMNS,
        MONTH_KEY: "int",
    },
    key=("listener_key", "song_key", "play_date_key"),
    parents={"listener_key": "dim_listener", "song_key": "dim_song"},
    sorted_by="play_date_key",
)

DIMENSIONS = (DIM_GENRE, DIM_ARTIST, DIM_LISTENER, DIM_SONG, DIM_PLAYLIST)
FACTS = (FACT_PLAYLIST_SONG, FACT_PLAY_HISTORY)
LOADED_TABLES = {table.name: table for table in DIMENSIONS + FACTS}


def get_source_table_name(table: Table) -> str:
    """Return the name of the source table that a dimension or fact is loaded from."""
    return table.name.partition("_")[2]


def build_unknown_member(spark: SparkSession, dimension: Table) -> DataFrame:
    """Return a dimension's unknown member row, which is current and valid from ``HISTORY_START``."""
    defaults_by_type = {
        "bigint": UNKNOWN_ID,
        "int": 1,
        "boolean": True,
        "string": UNKNOWN,
        "date": FIRST_DAY,
        "timestamp_ntz": HISTORY_START,
    }
    select_exprs = (
        f"CAST('{HISTORY_END if name == 'to_dt' else defaults_by_type[data_type]}' AS {data_type}) AS {name}"
        for name, data_type in dimension.columns.items()
    )
    return spark.sql(f"SELECT {', '.join(select_exprs)}")
