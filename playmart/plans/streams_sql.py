"""DuckDB SQL batch queries that define the expected results of the plans in ``streams``."""

from playmart.plans.shared_sql import (
    FEED_PLAYS,
    LISTENER_VERSIONS,
    IN_LOADABLE_RANGE,
    latest_edits_sql,
)

STREAM_LOAD_FACT_PLAYS = f"""
select listener_id, song_id, strftime(play_date, '%Y%m%d')::int as play_date_key
from (from {FEED_PLAYS} except from play_history)
semi join listener using (listener_id) semi join song using (song_id)
where play_date {IN_LOADABLE_RANGE}"""

STREAM_LISTENER_VERSIONS = f"select * exclude (created_date) from {LISTENER_VERSIONS}"

STREAM_PLAYLIST_MIRROR = f"""
select playlist_id, song_id, edited_at as last_edited_at
from (select distinct * from playlist_song)
full join {latest_edits_sql("entry_edits", "playlist_id, song_id")} using (playlist_id, song_id)
where is_delete is not true"""

STREAM_DAILY_GENRE_PLAYS = f"""
select play_date, coalesce(g.genre_name, 'Unknown') as genre_name,
       count(*) as play_count, count(distinct listener_id) as listener_count
from {FEED_PLAYS} left join song using (song_id) left join genre g using (genre_id) group by all"""

STREAM_TOP_SONGS_LAST_MONTH = f"""
select song_name, artist_name, count(*) as play_count
from (from play_history union from {FEED_PLAYS}) join song using (song_id) join artist using (artist_id)
where play_date >= date '2025-05-30'
group by all order by play_count desc, song_name nulls first, artist_name limit 5"""

STREAM_LISTENING_SESSIONS = """
with events as (
    select distinct listener_id, song_id, played_at from play_feed
    where listener_id is not null and song_id is not null and played_at is not null),
pauses as (
    select *, played_at - lag(played_at) over (partition by listener_id order by played_at) > '30 minutes' as paused
    from events),
numbered as (select *, count(*) filter (paused) over (partition by listener_id order by played_at) as n from pauses)
select listener_id, min(played_at) as session_start, max(played_at) as session_end,
       count(*) as event_count, count(distinct song_id) as song_count
from numbered group by listener_id, n"""

STREAM_ADDED_THEN_PLAYED = """
select edit_id, playlist_id, song_id, listener_id,
       min(played_at) filter (played_at between edited_at and edited_at + interval 24 hour) as first_played_at
from entry_edits join playlist using (playlist_id) left join play_feed using (listener_id, song_id)
where not is_delete and listener_id is not null group by edit_id, playlist_id, song_id, listener_id"""
