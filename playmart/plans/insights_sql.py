"""DuckDB reference queries for the plans in ``insights`` that have exact results."""

from playmart.plans.shared_sql import FACTS, LISTENER_STATES

LISTENER_FIRST_PLAYS = """
select listener_id, days[1] as first_play_date, days[2] as return_date,
       (days[1] - created_date)::int as days_to_first_play, (days[2] - days[1])::int as days_to_return,
       coalesce(len(days), 0) as active_days
from (select listener_id, created_date,
             list_sort(list(distinct play_date) filter (play_date between created_date and date '2025-06-15')) as days
      from listener left join play_history using (listener_id) group by listener_id, created_date)"""

SIGNUP_COHORT_RETENTION = """
with member_months as (
    select listener_id, created_date, unnest(range(datediff('month', created_date, date '2025-06-15') + 1)) as age
    from listener),
played as (
    select listener_id, datediff('month', created_date, play_date) as age, count(*) as plays
    from play_history join listener using (listener_id) group by all)
select strftime(created_date, '%Y-%m') as cohort, age::int as months_since, count(*) as cohort_size,
       count(plays) as active_listeners, coalesce(sum(plays), 0)::bigint as play_count,
       count(plays) / count(*) as retention
from member_months left join played using (listener_id, age) group by all"""

LISTENER_COMPLETENESS_TIMELINE = f"""
with snapshots as (
    select unnest(generate_series(date '2024-02-01', date '2025-07-01', interval 1 month))::date as snapshot_date),
profiles as (
    select snapshot_date, listener_id,
           arg_max([s.listener_name, s.email], step) as profile, arg_min([s.listener_name, s.email], step) as original
    from listener l join snapshots on l.created_date < snapshot_date join {LISTENER_STATES} s using (listener_id)
    where step = 1 or effective <= snapshot_date group by all)
select snapshot_date, count(listener_id) as listeners, count(*) filter (profile[1] = 'Unknown') as no_name,
       count(*) filter (profile[2] = 'Unknown') as no_email, count(*) filter (profile != original) as changed
from snapshots left join profiles using (snapshot_date) group by all"""

MONTHLY_PLAY_ROLLUP = f"""
select case grouping(month, genre_id, artist_id) when 0 then 'artist' when 1 then 'genre' when 3 then 'month'
       else 'total' end as grain, month, genre_id, artist_id,
       count(*) as play_count, count(distinct listener_id) as listener_count, count(distinct song_id) as song_count
from (select listener_id, song_id, strftime(play_date, '%Y-%m') as month,
             coalesce(s.genre_id, 0) as genre_id, coalesce(s.artist_id, 0) as artist_id
      from {FACTS} join song s using (song_id))
group by rollup (month, genre_id, artist_id)"""

MONTHLY_GENRE_CHARTS = """
with ranked as (
    select *, (row_number() over (partition by first_day, genre_id order by play_count desc, song_id))::int as place
    from (select date_trunc('month', play_date) as first_day, coalesce(s.genre_id, 0) as genre_id, song_id, song_name,
                 count(*) as play_count
          from play_history join song s using (song_id) group by all))
select strftime(r.first_day, '%Y-%m') as month, r.genre_id, r.place, r.song_id, r.song_name, r.play_count,
       earlier.place as previous_place
from ranked r
left join ranked earlier on earlier.song_id = r.song_id and earlier.first_day = r.first_day - interval 1 month
where r.place <= 5"""

APPROX_HEAVY_SONGS = """
select *, (sum(estimated_plays) over (partition by month))::bigint as month_plays
from (select strftime(play_date, '%Y-%m') as month, song_id, count(*) as estimated_plays from play_history group by all)
qualify estimated_plays * 1000 >= month_plays"""

PLAYLIST_FOLLOW_THROUGH = """
select *, played_songs / nullif(song_count, 0) as played_share from (
    select playlist_id, listener_id, count(distinct entry) as song_count,
           count(distinct entry) filter (play_date is not null) as played_songs, count(play_date) as play_count
    from playlist
    left join (select *, row_number() over () as entry from playlist_song) using (playlist_id)
    left join play_history using (listener_id, song_id)
    where listener_id is not null group by all)"""

SIMILAR_SONGS_BY_PLAYLIST = """
with entries as (
    select *, count(*) over (partition by song_id) as playlists from (select distinct * from playlist_song)),
pairs as (
    select a.song_id, b.song_id as other_song_id, count(*) as shared_playlists,
           count(*) / (any_value(a.playlists + b.playlists) - count(*)) as similarity
    from entries a join entries b on a.playlist_id = b.playlist_id and a.song_id != b.song_id
    group by all having count(*) >= 2)
select song_id, (row_number() over (partition by song_id order by similarity desc, other_song_id))::int as place,
       other_song_id, shared_playlists, similarity
from pairs qualify place <= 5"""

LINKED_LISTENER_ACCOUNTS = """
with recursive uses as (
    select distinct listener_id, nullif(lower(trim(email, ' ')), '') as address
    from (from listener union all by name from listener_edits)),
neighbours as (select distinct a.address, b.address as next from uses a join uses b using (listener_id)),
reached as (
    select address, min(listener_id) as account from uses where address is not null group by all
    union select next, account from reached join neighbours using (address)),
grouped as (
    select listener_id, coalesce(min(account), listener_id) as group_id
    from uses left join reached using (address) group by listener_id)
select *, count(*) over (partition by group_id) as group_size from grouped"""

PLAY_CHARTS_BY_NAME = """
with plays as (from play_history join song using (song_id)),
named as (
    select 'genre' as chart, genre_name from plays join genre using (genre_id)
    union all by name select 'artist' as chart, artist_name from plays join artist using (artist_id)
    union all by name select 'song' as chart, artist_name, song_name from plays join artist using (artist_id))
select chart, min(n.genre_name) as genre_name, min(n.artist_name) as artist_name, min(n.song_name) as song_name,
       count(*) as play_count, count(distinct (n.genre_name, n.artist_name, n.song_name)) as spellings,
       rank() over (partition by chart order by count(*) desc) as place
from named n
group by chart, lower(rtrim(n.genre_name, ' ')), lower(rtrim(n.artist_name, ' ')), lower(rtrim(n.song_name, ' '))"""
