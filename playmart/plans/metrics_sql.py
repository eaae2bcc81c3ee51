"""DuckDB reference queries for the plans in ``metrics``, with matching row order."""

from playmart.metrics.base import SHARED_METRICS
from playmart.plans.shared_sql import FACTS, LISTENER_VERSIONS

# CTEs that denormalize plays with the attributes the metrics need, for the source and star schemas.
_SOURCE = """wide as (
    select *, strftime(play_date, '%Y-%m') as month, song.song_id is not null as in_catalog
    from play_history left join song using (song_id)
    left join artist using (artist_id) left join genre using (genre_id))"""

_STAR = f"""songs as (
    select song_id, coalesce(s.song_name, 'Unknown') as song_name,
           if(s.artist_id is null, 0, a.artist_id) as artist_id,
           if(s.artist_id is null, 'Unknown', a.artist_name) as artist_name,
           if(s.genre_id is null, 'Unknown', g.genre_name) as genre_name
    from song s left join artist a on a.artist_id = s.artist_id left join genre g on g.genre_id = s.genre_id),
versions as (select row_number() over (order by listener_id, version_no) as listener_key, * from {LISTENER_VERSIONS}),
current as (from versions qualify version_no = max(version_no) over (partition by listener_id)),
wide as (select *, strftime(play_date, '%Y-%m') as month, true as in_catalog from {FACTS} join songs using (song_id))"""

_LAST_MONTH = "play_date >= date '2025-05-15'"
_LAST_QUARTER = "play_date >= date '2025-03-15'"
_SONG = "song_name, artist_name"
_BY_SONG = "song_name nulls first, artist_name nulls first"
_BY_GENRE = "genre_name nulls first"


def _top_k_sql(columns: str, condition: str, tiebreakers: str, k: int) -> str:
    return f"""select {columns}, count(*) as play_count from wide where {condition}
        group by all order by play_count desc, {tiebreakers} limit {k}"""


def _in_top_five_sql(column: str, condition: str = "in_catalog") -> str:
    return f"{column} in (select {column} from ({_top_k_sql(column, condition, f'{column} nulls first', 5)}))"


def _timeline(columns: str, condition: str, order_by: str) -> str:
    return f"""select {columns}, month, count(*) as play_count from wide where {condition}
        group by all order by {order_by}, month"""


def _fans(listeners: str, tiebreakers: str) -> str:
    return f"""select listener_id, listener_name, count(*) as play_count from wide join {listeners} using (listener_id)
        where {_in_top_five_sql("artist_id")} group by all order by play_count desc, {tiebreakers} limit 3"""


def _growth_sql(listeners: str) -> str:
    return f"""select *, count1 - count2 as increase from (
            select listener_id, listener_name,
                   count(*) filter (month = '2025-04') as count2, count(*) filter (month = '2025-05') as count1
            from wide join {listeners} using (listener_id) group by all)
        where count1 > 0 order by increase desc, listener_name nulls first, listener_id limit 3"""


def _ratio_sql(songs: str, playlist_songs: str, join_type: str) -> str:
    return f"""select distinct artist_name, song_name, playlist_count, play_count, play_count / playlist_count as ratio
        from {songs}
        join (select song_id, count(*) as playlist_count from {playlist_songs} group by all) using (song_id)
        {join_type} (select song_id, count(*) as play_count from wide group by all) using (song_id)
        where artist_name is not null order by ratio desc nulls last, {_BY_SONG}, playlist_count limit 3"""


_AVG_MONTHLY_PLAYS = """
select count(*) / nullif(count(distinct (listener_id, month)), 0) as avg_songs_per_listener_per_month from wide"""
_MONTHLY_PLAYS = (
    "select month, count(*) as play_count from wide group by all order by month"
)
_LAPSED_GENRES = """select genre_name from wide where genre_name is not null group by all
    having max(play_date) between date '2024-11-15' and date '2025-05-14'"""

SRC_AVG_MONTHLY_PLAYS = f"with {_SOURCE} {_AVG_MONTHLY_PLAYS}"
SRC_TOP_SONGS = f"with {_SOURCE} " + _top_k_sql(
    "artist_name, song_name", "artist_name is not null", _BY_SONG, 5
)
SRC_NEW_LISTENER_PLAYS = """
select count(*) filter (created_date >= date '2024-06-15') as total_songs_played
from play_history join listener using (listener_id)"""
SRC_TOP_GENRES = f"with {_SOURCE} " + _top_k_sql(
    "genre_name", "genre_name is not null", _BY_GENRE, 3
)
SRC_TOP_FANS = f"with {_SOURCE} " + _fans(
    "listener", "listener_name nulls first, listener_id"
)
SRC_TOP_SONGS_LAST_MONTH = f"with {_SOURCE} " + _top_k_sql(
    _SONG, f"artist_name is not null and {_LAST_MONTH}", _BY_SONG, 5
)
SRC_TOP_GENRES_LAST_QUARTER = f"with {_SOURCE} " + _top_k_sql(
    "genre_name", f"genre_name is not null and {_LAST_QUARTER}", _BY_GENRE, 3
)
SRC_LAPSED_GENRES = f"""
with {_SOURCE} from ({_LAPSED_GENRES})
where not exists (from wide where in_catalog and genre_id is null and {_LAST_MONTH}) order by genre_name"""
SRC_MONTHLY_PLAYS = f"with {_SOURCE} {_MONTHLY_PLAYS}"
SRC_TOP_SONG_TIMELINE = f"with {_SOURCE} " + _timeline(
    _SONG,
    f"artist_name is not null and {_in_top_five_sql('song_id', 'true')}",
    _BY_SONG,
)
SRC_TOP_GENRE_TIMELINE = f"with {_SOURCE} " + _timeline(
    "genre_name",
    f"genre_name is not null and {_in_top_five_sql('genre_id')}",
    _BY_GENRE,
)
SRC_LISTENER_GROWTH = f"with {_SOURCE} " + _growth_sql("listener")
SRC_PLAY_TO_PLAYLIST_RATIO = f"with {_SOURCE} " + _ratio_sql(
    "song join artist using (artist_id)", "playlist_song", "left join"
)
SRC_INCOMPLETE_LISTENERS = (
    "from listener where (listener_name || email) is null order by listener_id"
)
SRC_INCOMPLETE_PLAYLISTS = """
select playlist.*, listener_name from playlist left join listener using (listener_id)
where (playlist_name || listener_name) is null order by playlist_id"""
SRC_INCOMPLETE_SONGS = """
select song_id, song_name, artist_name, genre_name
from (from song where (song_name || artist_id || genre_id) is null)
left join artist using (artist_id) left join genre using (genre_id) order by song_id"""

DW_AVG_MONTHLY_PLAYS = f"with {_STAR} {_AVG_MONTHLY_PLAYS}"
DW_TOP_SONGS = f"with {_STAR} " + _top_k_sql(
    "artist_name, song_name", "true", _BY_SONG, 5
)
DW_NEW_LISTENER_PLAYS = f"""
with {_STAR}
select count(*) filter (signed_up >= date '2024-06-15') as total_songs_played from (
    select arg_max(created_date, version_no) as signed_up
    from (select *, row_number() over () as play from wide) join versions using (listener_id)
    where from_dt <= play_date group by play)"""
DW_TOP_GENRES = f"with {_STAR} " + _top_k_sql("genre_name", "true", _BY_GENRE, 3)
DW_TOP_FANS = f"with {_STAR} " + _fans("current", "listener_id")
DW_TOP_SONGS_LAST_MONTH = f"with {_STAR} " + _top_k_sql(_SONG, _LAST_MONTH, _BY_SONG, 5)
DW_TOP_GENRES_LAST_QUARTER = f"with {_STAR} " + _top_k_sql(
    "genre_name", _LAST_QUARTER, _BY_GENRE, 3
)
DW_LAPSED_GENRES = f"with {_STAR} {_LAPSED_GENRES} order by genre_name"
DW_MONTHLY_PLAYS = f"with {_STAR} {_MONTHLY_PLAYS}"
DW_TOP_SONG_TIMELINE = f"with {_STAR} " + _timeline(
    _SONG, _in_top_five_sql("song_id"), _BY_SONG
)
DW_TOP_GENRE_TIMELINE = f"with {_STAR} " + _timeline(
    "genre_name", _in_top_five_sql("genre_name"), _BY_GENRE
)
DW_LISTENER_GROWTH = f"with {_STAR} " + _growth_sql("current")
DW_PLAY_TO_PLAYLIST_RATIO = f"with {_STAR} " + _ratio_sql(
    "songs", "playlist_song semi join playlist using (playlist_id)", "join"
)
DW_INCOMPLETE_LISTENERS = f"""
with {_STAR} select listener_key, listener_id, listener_name, email, from_dt from current
where 'Unknown' in (listener_name, email) order by listener_id"""
DW_INCOMPLETE_PLAYLISTS = f"""
with {_STAR} from (
    select playlist_id, coalesce(p.playlist_name, 'Unknown') as playlist_name,
           if(p.listener_id is null, 0, c.listener_id) as listener_id,
           if(p.listener_id is null, 'Unknown', c.listener_name) as listener_name
    from playlist p left join current c on c.listener_id = p.listener_id)
where 'Unknown' in (playlist_name, listener_name) order by playlist_id"""
DW_INCOMPLETE_SONGS = f"""
with {_STAR} select * exclude (artist_id) from songs
where 'Unknown' in (song_name, artist_name, genre_name) order by song_id"""
DW_MOST_CHANGED_LISTENERS = f"""
with {_STAR} select listener_id as source_listener_id, listener_name, version_no::bigint as change_count from current
order by change_count desc, listener_name, listener_id limit 3"""

# (source query, warehouse query, columns to compare) for each shared metric, in report order.
_METRIC_QUERY_PAIRS = (
    (SRC_AVG_MONTHLY_PLAYS, DW_AVG_MONTHLY_PLAYS, "*"),
    (SRC_TOP_SONGS, DW_TOP_SONGS, "*"),
    (SRC_NEW_LISTENER_PLAYS, DW_NEW_LISTENER_PLAYS, "*"),
    (SRC_TOP_GENRES, DW_TOP_GENRES, "*"),
    (SRC_TOP_FANS, DW_TOP_FANS, "*"),
    (SRC_TOP_SONGS_LAST_MONTH, DW_TOP_SONGS_LAST_MONTH, "*"),
    (SRC_TOP_GENRES_LAST_QUARTER, DW_TOP_GENRES_LAST_QUARTER, "*"),
    (SRC_LAPSED_GENRES, DW_LAPSED_GENRES, "*"),
    (SRC_MONTHLY_PLAYS, DW_MONTHLY_PLAYS, "*"),
    (SRC_TOP_SONG_TIMELINE, DW_TOP_SONG_TIMELINE, "*"),
    (SRC_TOP_GENRE_TIMELINE, DW_TOP_GENRE_TIMELINE, "*"),
    (SRC_LISTENER_GROWTH, DW_LISTENER_GROWTH, "*"),
    (SRC_PLAY_TO_PLAYLIST_RATIO, DW_PLAY_TO_PLAYLIST_RATIO, "*"),
    (
        SRC_INCOMPLETE_LISTENERS,
        DW_INCOMPLETE_LISTENERS,
        "listener_id, listener_name, email",
    ),
    (SRC_INCOMPLETE_PLAYLISTS, DW_INCOMPLETE_PLAYLISTS, "*"),
    (SRC_INCOMPLETE_SONGS, DW_INCOMPLETE_SONGS, "*"),
)


def _report_summary_sql(names: tuple[str, ...], queries: list[str]) -> str:
    return " union all ".join(
        f"select {metric_no} as metric_no, '{name}' as metric_name, count(*) as row_count from ({query})"
        for metric_no, (name, query) in enumerate(
            zip(names, queries, strict=True), start=1
        )
    )


SOURCE_METRICS_REPORT = _report_summary_sql(
    SHARED_METRICS, [source_sql for source_sql, _, _ in _METRIC_QUERY_PAIRS]
)
WAREHOUSE_METRICS_REPORT = _report_summary_sql(
    (*SHARED_METRICS, "most_changed_listeners"),
    [
        *(warehouse_sql for _, warehouse_sql, _ in _METRIC_QUERY_PAIRS),
        DW_MOST_CHANGED_LISTENERS,
    ],
)
COMPARE_METRIC_FORMS = " union all ".join(
    f"""(with a as materialized (select {columns} from ({source_sql})), b as materialized (select {columns} from ({warehouse_sql}))
        select '{name}' as metric_name, count(*) as matched, (select count(*) from a) - count(*) as source_only,
               (select count(*) from b) - count(*) as warehouse_only
        from (from a intersect from b))"""
    for name, (source_sql, warehouse_sql, columns) in zip(
        SHARED_METRICS, _METRIC_QUERY_PAIRS, strict=True
    )
)
