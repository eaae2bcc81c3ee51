"""DuckDB reference queries that define the expected results of the plans in ``warehouse``."""

from playmart.plans.shared_sql import (
    EDITED,
    FACTS,
    FEED_PLAYS,
    LISTENER_STATES,
    LISTENER_VERSIONS,
    IN_LOADABLE_RANGE,
    PURGED,
    latest_edits_sql,
)

_START = "timestamp '2000-01-01'"
_END = "timestamp '2079-01-01'"
_RUN_1 = "timestamp '2025-06-15 10:00:00'"
_RUN_2 = "timestamp '2025-07-01 10:00:00'"
_ENTITIES = ("genre", "artist", "listener", "song", "playlist")
_VALID_ENTRIES = "(from playlist_song semi join playlist using (playlist_id) semi join song using (song_id))"


def _names_sql(entity: str, relation: str) -> str:
    return f"(select {entity}_id, coalesce({entity}_name, 'Unknown') as {entity}_name from {relation})"


def _initial_names_sql(entity: str) -> str:
    return f"(from {_names_sql(entity, entity)} union all select 0, 'Unknown')"


def _updated_names_sql(entity: str) -> str:
    edited_sql = _names_sql(entity, EDITED[entity])
    return f"(from {edited_sql} union all from {_initial_names_sql(entity)} anti join {edited_sql} using ({entity}_id))"


def _denormalized_sql(entity: str, parents: tuple[str, ...], later: bool) -> str:
    build_names_sql = _updated_names_sql if later else _initial_names_sql
    parent_columns = "".join(
        f", {parent}s.{parent}_id as source_{parent}_id, {parent}_name"
        for parent in parents
    )
    joins = "".join(
        f" left join {build_names_sql(parent)} {parent}s on {parent}s.{parent}_id = coalesce(t.{parent}_id, 0)"
        for parent in parents
    )
    return f"""(
        select t.{entity}_id as source_{entity}_id, coalesce(t.{entity}_name, 'Unknown') as {entity}_name{parent_columns}
        from {EDITED[entity] if later else entity} t{joins})"""


def _scd1_dimension_sql(entity: str, *parents: str) -> str:
    """Return SQL for an SCD Type 1 dimension after both loads, with a surrogate key if it has ``parents``."""
    natural_key = f"source_{entity}_id"
    surrogate_key_sql = f"row_number() over (order by {natural_key} not in (select {natural_key} from run_1), {natural_key}) as {entity}_key, "
    unknown_member = ", ".join(["0, 'Unknown'"] * (1 + len(parents)))
    return f"""
    with run_1 as {_denormalized_sql(entity, parents, later=False)},
         changed as (from {_denormalized_sql(entity, parents, later=True)} except from run_1)
    select {surrogate_key_sql if parents else ""} * from (
        select *, {_RUN_1} as updated_dt from run_1 anti join changed using ({natural_key})
        union all select *, {_RUN_2} from changed)
    union all select {"0, " if parents else ""} {unknown_member}, {_START}"""


LOAD_DIM_GENRE = _scd1_dimension_sql("genre")
LOAD_DIM_ARTIST = _scd1_dimension_sql("artist")
LOAD_DIM_SONG = _scd1_dimension_sql("song", "artist", "genre")
LOAD_DIM_PLAYLIST = _scd1_dimension_sql("playlist", "listener")

_PROFILE_COLUMNS = """listener_id as source_listener_id, coalesce(t.listener_name, 'Unknown') as listener_name,
    coalesce(t.email, 'Unknown') as email, created_date"""


def _scd2_listener_sql(collation_template: str) -> str:
    """Return SQL for the SCD Type 2 listener dimension after both loads, comparing text via ``collation_template``."""
    is_unchanged = " and ".join(
        f"{collation_template.format('e.' + column)} = {collation_template.format('r.' + column)}"
        for column in ("listener_name", "email")
    )
    return f"""
    with run_1 as (select {_PROFILE_COLUMNS} from listener t),
         opened as (from (select {_PROFILE_COLUMNS} from {EDITED["listener"]} t) e
                    anti join run_1 r on e.source_listener_id = r.source_listener_id and {is_unchanged})
    select row_number() over (order by updated_dt, source_listener_id) as listener_key, * from (
        select *, {_START} as from_dt,
               if(source_listener_id in (select source_listener_id from opened), {_RUN_2} - interval 1 minute, {_END})
                   as to_dt,
               {_RUN_1} as updated_dt
        from run_1
        union all
        select *, if(source_listener_id in (select listener_id from listener), {_RUN_2}, {_START}), {_END}, {_RUN_2}
        from opened)
    union all select 0, 0, 'Unknown', 'Unknown', date '2000-01-01', {_START}, {_END}, {_START}"""


LOAD_DIM_LISTENER = _scd2_listener_sql("{}")
LOAD_DIM_LISTENER_IGNORING_CASE = _scd2_listener_sql("lower(rtrim({}, ' '))")

LOAD_DIM_LISTENER_PERIODICALLY = f"""
with runs as (select unnest(generate_series(timestamp '2024-01-01 10:00:00', {_RUN_2}, interval 6 month)) as run_at),
seen as (
    select run_at, {_PROFILE_COLUMNS}
    from (from listener union all by name from listener_edits) t join runs on edited_at is null or edited_at < run_at
    qualify is_delete is not true
        and 1 = row_number() over (partition by listener_id, run_at order by edited_at desc nulls last, edit_id desc)),
opened as (
    from seen qualify (listener_name, email) is distinct from
                      lag((listener_name, email)) over (partition by source_listener_id order by run_at))
select source_listener_id as listener_id, (row_number() over history)::int as version_no,
       listener_name, email, created_date, if(version_no = 1, {_START}, run_at) as from_dt,
       coalesce(lead(run_at) over history - interval 1 minute, {_END}) as to_dt
from opened window history as (partition by source_listener_id order by run_at)"""

LOAD_FACT_PLAYLIST_SONG = f"""
select distinct playlist_id, song_id, playlist_key, song_key, coalesce(first_loaded, {_RUN_2}) as updated_dt
from {EDITED["playlist_song"]}
left join (select *, {_RUN_1} as first_loaded from {_VALID_ENTRIES}) using (playlist_id, song_id)
join ({LOAD_DIM_PLAYLIST}) on source_playlist_id = playlist_id
join ({LOAD_DIM_SONG}) on source_song_id = song_id"""

_PERIODIC_RUNS_CTE = f"runs as (select unnest(generate_series({_RUN_1}, {_RUN_2}, interval 8 day)) as run_at)"


def _rows_per_run_sql(table: str, edit_log: str, key: str) -> str:
    """Return SQL for a table's rows as of each run in ``runs``, with all earlier edits applied."""
    return f"""(
    from (select distinct * from {table} union all by name from {edit_log}) join runs on coalesce(edited_at < run_at, true)
    qualify is_delete is not true
        and 1 = row_number() over (partition by {key}, run_at order by edited_at desc nulls last, edit_id desc))"""


def _members_per_run_sql(entity: str) -> str:
    edit_log = f"(select *, entity_name as {entity}_name from catalog_edits where entity = '{entity}' and {entity}_id > 0)"
    return _rows_per_run_sql(entity, edit_log, f"{entity}_id")


def _names_per_run_sql(entity: str) -> str:
    """Return SQL for a dimension's members as of each run in ``runs``, with their last known source names."""
    return f"""(
    select runs.run_at, {entity}_id, arg_max(coalesce({entity}_name, 'Unknown'), seen.run_at) as {entity}_name
    from runs join {_members_per_run_sql(entity)} seen on seen.run_at <= runs.run_at group by all
    union all select run_at, 0, 'Unknown' from runs)"""


LOAD_DIM_SONG_PERIODICALLY = f"""
with {_PERIODIC_RUNS_CTE},
seen as (
    select song_id as source_song_id, s.run_at as updated_dt, min(s.run_at) over (partition by song_id) as first_seen,
           struct_pack(song_name := coalesce(song_name, 'Unknown'), source_artist_id := a.artist_id, artist_name,
                       source_genre_id := g.genre_id, genre_name) as song
    from {_members_per_run_sql("song")} s
    left join {_names_per_run_sql("artist")} a on a.run_at = s.run_at and a.artist_id = coalesce(s.artist_id, 0)
    left join {_names_per_run_sql("genre")} g on g.run_at = s.run_at and g.genre_id = coalesce(s.genre_id, 0)),
written as (from seen qualify song is distinct from lag(song) over (partition by source_song_id order by updated_dt))
select row_number() over (order by first_seen, source_song_id) as song_key, source_song_id, song.*, updated_dt
from (from written qualify updated_dt = max(updated_dt) over (partition by source_song_id))
union all select 0, 0, 'Unknown', 0, 'Unknown', 0, 'Unknown', {_START}"""

LOAD_FACT_PLAYLIST_SONG_PERIODICALLY = f"""
with {_PERIODIC_RUNS_CTE},
unbroken as (
    select playlist_id, song_id, run_at from {_rows_per_run_sql("playlist_song", "entry_edits", "playlist_id, song_id")}
    semi join {_names_per_run_sql("playlist")} using (run_at, playlist_id)
    semi join {_names_per_run_sql("song")} using (run_at, song_id)
    qualify date_diff('day', run_at, {_RUN_2}) // 8 + 1
            = row_number() over (partition by playlist_id, song_id order by run_at desc))
select playlist_id, song_id, min(run_at) as updated_dt from unbroken group by all"""

LOAD_FACT_PLAY_HISTORY = f"""
select listener_id, song_id, strftime(play_date, '%Y%m%d')::int as play_date_key, version_from_dt, updated_dt from (
    select distinct *, {_START} as version_from_dt, {_RUN_1} as updated_dt from {FACTS}
    union all
    select p.*, from_dt, {_RUN_2}
    from ((from play_history union from {FEED_PLAYS}) except from {FACTS}) p
    join ({LOAD_DIM_LISTENER}) on source_listener_id = listener_id and play_date between from_dt and to_dt
    where listener_key > 0 and song_id in (select song_id from song union select song_id from {EDITED["song"]}))"""

ETL_INITIAL_LOAD = f"""
with members as (
    select 'genre' as entity, genre_id as id, genre_name = 'Unknown' as is_unknown from {_initial_names_sql("genre")}
    union all select 'artist', artist_id, artist_name = 'Unknown' from {_initial_names_sql("artist")}
    union all select 'listener', source_listener_id, 'Unknown' in (listener_name, email)
        from (select {_PROFILE_COLUMNS} from listener t)
    union all select 'song', source_song_id, 'Unknown' in (song_name, artist_name, genre_name)
        from {_denormalized_sql("song", ("artist", "genre"), later=False)}
    union all select 'playlist', source_playlist_id, 'Unknown' in (playlist_name, listener_name)
        from {_denormalized_sql("playlist", ("listener",), later=False)}
    union all select unnest(['listener', 'song', 'playlist']), 0, true),
unknown as (from members where is_unknown)
select 'dim_' || entity as table_name, count(*) as row_count, count(*) filter (is_unknown) as unknown_rows
from members group by all
union all select 'fact_playlist_song', count(*), count(*) filter (
    song_id in (select id from unknown where entity = 'song')
    or playlist_id in (select id from unknown where entity = 'playlist')) from {_VALID_ENTRIES}
union all select 'fact_play_history', count(*), count(*) filter (
    song_id in (select id from unknown where entity = 'song')
    or listener_id in (select id from unknown where entity = 'listener')) from {FACTS}"""

_FIRST_RUN_COUNTS = " union all ".join(
    [
        *(
            f"select 'dim_{name}' as table_name, count(*) as loaded, 1::bigint as seeded from {name}"
            for name in _ENTITIES
        ),
        f"select 'fact_playlist_song', count(*), 0 from {_VALID_ENTRIES}",
        f"select 'fact_play_history', count(*), 0 from {FACTS}",
    ]
)

_SECOND_RUN_COUNTS = " union all ".join(
    f"""select '{name}' as table_name, count(*) as row_count, count(*) filter (updated_dt = {_RUN_2}) as stamped,
        count(*) filter ({f"to_dt < {_END}" if name == "dim_listener" else "false"}) as closed from ({query})"""
    for name, query in {
        "dim_genre": LOAD_DIM_GENRE,
        "dim_artist": LOAD_DIM_ARTIST,
        "dim_listener": LOAD_DIM_LISTENER,
        "dim_song": LOAD_DIM_SONG,
        "dim_playlist": LOAD_DIM_PLAYLIST,
        "fact_playlist_song": LOAD_FACT_PLAYLIST_SONG,
        "fact_play_history": LOAD_FACT_PLAY_HISTORY,
    }.items()
)

ETL_INCREMENTAL_LOAD = f"""
select table_name, if(seeded = 1, row_count - loaded - 1, stamped) as inserted, stamped - inserted + closed as updated,
       loaded + seeded + inserted - row_count as deleted, row_count
from ({_FIRST_RUN_COUNTS}) join ({_SECOND_RUN_COUNTS}) using (table_name)"""

ETL_RERUN_UNCHANGED = f"""
select table_name, loaded + seeded as row_count, 0::bigint as changed_rows,
       case when loaded > 0 then {_RUN_1} when seeded > 0 then {_START} end as last_updated
from ({_FIRST_RUN_COUNTS})"""

ETL_RESTART_AFTER_STOP = f"""
select listener_id, version_count, open_versions, coalesce(plays, 0) as play_count
from (select source_listener_id as listener_id, count(*) as version_count,
             count(*) filter (to_dt = {_END}) as open_versions
      from ({LOAD_DIM_LISTENER}) where listener_key > 0 group by all)
left join (select listener_id, count(*) as plays from ({LOAD_FACT_PLAY_HISTORY}) group by all) using (listener_id)"""

ETL_LOAD_ADDED_FILES = f"""
with filed as (
    select *, 1 as filed_by from play_history union all select *, 3 from (from {FEED_PLAYS} except from play_history)),
plays as (
    select distinct *, case
        when listener_id in (select listener_id from listener) and song_id in (select song_id from song) then filed_by
        when listener_id in (select listener_id from listener union select listener_id from {EDITED["listener"]})
             and song_id in (select song_id from song union select song_id from {EDITED["song"]}) then 4
        else 5 end as loaded_by
    from filed where play_date {IN_LOADABLE_RANGE})
select load_no::int as load_no, (select count(*) from filed where filed_by = load_no) as in_new_files,
       (select count(*) from plays where loaded_by = load_no) as loaded,
       (select count(*) from plays where filed_by <= load_no and load_no < loaded_by) as waiting
from range(1, 5) loads(load_no)"""

ETL_LOAD_AFTER_ERASURE = f"""
with unused as (select listener_id from listener anti join play_history using (listener_id)),
first_keys as (
    select 'dim_listener' as table_name, listener_id as source_id, listener_id in (from unused) as erased from listener
    union all select 'dim_playlist', playlist_id, coalesce(listener_id in (from unused), false) from playlist),
issued as (
    select *, 1 as run_no from first_keys
    union all
    select 'dim_listener', source_listener_id, false, 2
    from (select {_PROFILE_COLUMNS} from {latest_edits_sql("listener_edits", "listener_id")} t where not is_delete)
    anti join (select {_PROFILE_COLUMNS} from listener t where listener_id not in (from unused))
        using (source_listener_id, listener_name, email)
    union all
    select 'dim_playlist', playlist_id, false, 2 from {EDITED["playlist"]}
    where playlist_id in (select playlist_id from catalog_edits where entity = 'playlist')
        and playlist_id not in (select source_id from first_keys where table_name = 'dim_playlist' and not erased))
select table_name, source_id, run_no,
       row_number() over (partition by table_name order by run_no, source_id) as surrogate_key, erased
from issued"""

_PLAY_KEY = "listener_id, song_id, play_date_key"
_CHANGED_PLAYS = f"""(
    select *, strftime(play_date, '%Y%m%d')::int as play_date_key from (from play_history union from {FEED_PLAYS}))"""


def _reconciliation_sql(
    table: str, key: str, source: str, initial_load: str, incremental_load: str
) -> str:
    return " union all ".join(
        f"""select '{stage}' as stage, '{table}' as table_name, count(s and w or null) as matched,
            count(s) - matched as source_only, count(w) - matched as warehouse_only
        from (select distinct {key}, true as s from {source})
        full join (select distinct {key}, true as w from {target}) using ({key})"""
        for stage, target in (("before", initial_load), ("after", incremental_load))
    )


PUBLISH_NAMED_DATABASES = " union all ".join(
    [
        *(
            _reconciliation_sql(
                name,
                f"{name}_id",
                EDITED[name],
                name,
                f"(from {name} union from {EDITED[name]})",
            )
            for name in _ENTITIES
        ),
        _reconciliation_sql(
            "playlist_song",
            "playlist_id, song_id",
            EDITED["playlist_song"],
            _VALID_ENTRIES,
            f"({LOAD_FACT_PLAYLIST_SONG})",
        ),
        _reconciliation_sql(
            "play_history",
            _PLAY_KEY,
            _CHANGED_PLAYS,
            f"(from ({LOAD_FACT_PLAY_HISTORY}) where updated_dt = {_RUN_1})",
            f"({LOAD_FACT_PLAY_HISTORY})",
        ),
    ]
)

REFRESH_DASHBOARD_COUNTS = f"""
with plays as materialized (
    select song_id, printf('%d-%02d', play_date_key // 10000, play_date_key // 100 % 100) as month,
           f.updated_dt = {_RUN_2} as is_new, at_first.genre_name as first_genre, later.genre_name,
           play_date_key >= 20250601 and coalesce(later.source_genre_id in (10, 15), false) as is_purged
    from ({LOAD_FACT_PLAY_HISTORY}) f join ({LOAD_DIM_SONG}) later on later.source_song_id = song_id
    left join {_denormalized_sql("song", ("genre",), later=False)} at_first on at_first.source_song_id = song_id)
select refresh_no, month, genre_name, count(*) as play_count, count(distinct song_id) as song_count, month_changed
from (select 1 as refresh_no, month, first_genre as genre_name, song_id, true as month_changed
      from plays where not is_new
      union all select 2, month, genre_name, song_id, month in (select month from plays where is_new) from plays
      union all select 3, month, genre_name, song_id, month in (select month from plays where is_purged)
      from plays where not is_purged)
group by all"""

BUILD_DIM_DATE = f"""
select strftime(d, '%Y%m%d')::int as date_key, d::date as full_date, year(d)::int as year, month(d)::int as month
from (select unnest(generate_series(min(play_date), max(play_date), interval 1 day)) as d
      from play_history where play_date {IN_LOADABLE_RANGE})"""

LISTENER_HISTORY_REPLAY = f"from {LISTENER_VERSIONS}"

POINT_IN_TIME_PLAYS = f"""
select listener_id, song_id, play_date, arg_max(listener_name, step) as listener_name, arg_max(email, step) as email
from (select *, row_number() over () as play from play_history) join {LISTENER_STATES} using (listener_id)
where play_date {IN_LOADABLE_RANGE} and (step = 1 or effective <= play_date)
group by play, listener_id, song_id, play_date"""

ASSIGN_SURROGATE_KEYS = f"""
select * exclude (load_no), row_number() over (order by load_no, play_date, listener_id, song_id) as play_key, load_no
from (select *, 1 as load_no from play_history
      union all select *, 2 from (from {FEED_PLAYS} except from play_history))"""

DAILY_LOAD_CATCH_UP = f"""
with nights as (select distinct received_at::date as load_date from play_feed),
known_listeners as (
    select listener_id, '-infinity'::date as since from listener
    union all select listener_id, min(edited_at)::date from listener_edits where not is_delete group by all),
known_songs as (
    select song_id, '-infinity'::date as since from song
    union all
    select song_id, min(edited_at)::date from catalog_edits where entity = 'song' and not is_delete group by all),
new as (
    from (select listener_id, song_id, played_at::date as play_date, min(received_at)::date as received
          from play_feed where listener_id is not null and song_id is not null group by all)
    anti join play_history using (listener_id, song_id, play_date)
    where play_date {IN_LOADABLE_RANGE}),
dated as (
    select new.*, min(load_date) as loaded_on
    from new
    left join known_listeners l using (listener_id)
    left join known_songs s using (song_id)
    left join nights on load_date >= received and load_date >= l.since and load_date >= s.since
    group by all)
select load_date, count(*) filter (loaded_on = load_date) as loaded,
       count(*) filter (loaded_on = load_date and play_date < load_date) as late,
       count(received) filter (loaded_on is null or loaded_on > load_date) as waiting
from nights left join dated on received <= load_date group by load_date"""

PURGE_GENRE_PLAYS = f"""
select model, strftime(play_date, '%Y-%m') as month,
       count(*) filter ({PURGED}) as removed, count(*) filter (not {PURGED}) as remaining
from (select 'source' as model, * from play_history union all select 'warehouse', * from {FACTS})
group by all"""

LAPSED_GENRES_AFTER_PURGE = f"""
with plays as (
    from (select 'source' as model, * from play_history union all select 'warehouse', * from {FACTS})
    join song using (song_id) left join genre using (genre_id) where not {PURGED})
select model, if(model = 'warehouse' and genre_id is null, 'Unknown', p.genre_name) as genre_name
from plays p
where (p.genre_name is not null or (model = 'warehouse' and genre_id is null)) and model not in (
    select model from plays where model = 'source' and genre_id is null and play_date >= date '2025-05-15')
group by 1, 2 having max(play_date) between date '2024-11-15' and date '2025-05-14'"""

RESET_SOURCE_AND_WAREHOUSE = " union all ".join(
    [
        f"select table_name, loaded + seeded as rows_before, seeded as rows_after from ({_FIRST_RUN_COUNTS})",
        *(
            f"select '{name}', count(*), 0 from {name}"
            for name in (*_ENTITIES, "playlist_song", "play_history")
        ),
    ]
)

_CLOSED_LISTENER_FILTER = "listener_id in (from closed)"
_CLOSED_OWNER_FILTER = (
    f"playlist_id in (select playlist_id from playlist where {_CLOSED_LISTENER_FILTER})"
)

ERASE_LISTENERS_EVERYWHERE = f"""
with closed as (select listener_id from {latest_edits_sql("listener_edits", "listener_id")} where is_delete)
""" + " union all ".join(
    f"""select '{table}' as table_name, count(*) filter ({delete_condition}) as removed,
        count(*) - count(*) filter ({delete_condition}) + {int(table.startswith("dim_"))} as remaining from {relation}"""
    for table, relation, delete_condition in (
        ("listener", "listener", _CLOSED_LISTENER_FILTER),
        ("playlist", "playlist", _CLOSED_LISTENER_FILTER),
        ("playlist_song", "playlist_song", _CLOSED_OWNER_FILTER),
        ("play_history", "play_history", _CLOSED_LISTENER_FILTER),
        ("dim_listener", LISTENER_VERSIONS, _CLOSED_LISTENER_FILTER),
        ("dim_playlist", "playlist", _CLOSED_LISTENER_FILTER),
        ("fact_playlist_song", _VALID_ENTRIES, _CLOSED_OWNER_FILTER),
        ("fact_play_history", FACTS, _CLOSED_LISTENER_FILTER),
    )
)
