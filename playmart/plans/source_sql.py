"""DuckDB SQL queries that define the expected results of the plans in ``source``."""

from collections.abc import Iterator

from playmart.plans.shared_sql import EDITED, FEED_PLAYS, latest_edits_sql
from playmart.sources.mixed import get_mixed_column_name

_COLUMNS = {
    "genre": ["genre_id", "genre_name"],
    "artist": ["artist_id", "artist_name"],
    "listener": ["listener_id", "listener_name", "email", "created_date"],
    "song": ["song_id", "song_name", "artist_id", "genre_id"],
    "playlist": ["playlist_id", "playlist_name", "listener_id"],
    "playlist_song": ["playlist_id", "song_id"],
    "play_history": ["listener_id", "song_id", "play_date"],
}
# The definitions below use the bulk import's column names.
_PRIMARY_KEYS = {
    **{
        table: [f"{table}_id"]
        for table in ("genre", "artist", "listener", "song", "playlist")
    },
    "playlist_song": ["playlist_id", "song_id"],
    "play_history": ["listener_id", "song_id", "entity_date"],
}
_REQUIRED_NON_KEY_COLUMNS = {
    "genre": ["entity_name"],
    "artist": ["entity_name"],
    "listener": ["entity_date"],
}
_UNIQUE_NAME_SCOPES = {
    "genre": "''",
    "artist": "''",
    "listener": "email",
    "song": "artist_id",
    "playlist": "listener_id",
}
_PARENT_TABLES = {
    "song": ["artist", "genre"],
    "playlist": ["listener"],
    "playlist_song": ["playlist", "song"],
    "play_history": ["listener", "song"],
}

_STORED_AND_INCOMING = """everything as (
    select 'genre' as entity, genre_id, genre_name as entity_name from genre
    union all by name select 'artist' as entity, artist_id, artist_name as entity_name from artist
    union all by name select 'song' as entity, *, song_name as entity_name from song
    union all by name
        select 'listener' as entity, *, listener_name as entity_name, created_date as entity_date from listener
    union all by name select 'playlist' as entity, *, playlist_name as entity_name from playlist
    union all by name select 'playlist_song' as entity, * from playlist_song
    union all by name select 'play_history' as entity, *, play_date as entity_date from play_history
    union all by name from import_rows)"""
_COUNTS_BY_ORIGIN = (
    "count(*) - count(row_id) as stored_rows, count(row_id) as offered_rows"
)
_NAMES = " union all ".join(
    f"""select entity as table_name, entity_name, {scope}::varchar as paired_with, row_id from everything
        where entity = '{table}' and entity_name is not null and {scope} is not null"""
    for table, scope in _UNIQUE_NAME_SCOPES.items()
)


def _draw(*key_columns: str) -> str:
    return (
        f"('0x' || left(md5(concat_ws(':', 42, {', '.join(key_columns)})), 15))::bigint"
    )


def _casefold_sql(expr: str) -> str:
    return f"lower(rtrim({expr}::varchar, ' '))"


def _invalid_text_sql(table: str) -> str:
    text_columns = ["entity_name"] * (table in _UNIQUE_NAME_SCOPES) + ["email"] * (
        table == "listener"
    )
    return (
        " or ".join(
            f"trim({column}, ' ') = '' or length({column}) > 100"
            for column in text_columns
        )
        or "false"
    )


def _validate_import_sql(table: str, ignore_case: bool) -> str:
    """Build CTEs that validate one table's import rows. Existing rows have a null row_id, so they rank first."""
    is_missing = " or ".join(
        f"{column} is null"
        for column in _PRIMARY_KEYS[table] + _REQUIRED_NON_KEY_COLUMNS.get(table, [])
    )
    has_invalid_text = _invalid_text_sql(table)
    is_orphan = " or ".join(
        f"{parent}_id not in (select {parent}_id from judged_{parent} where verdict = 'accepted')"
        f" and {parent}_id is not null"
        for parent in _PARENT_TABLES.get(table, [])
    )
    scope = _UNIQUE_NAME_SCOPES.get(table, "null")
    unique_key = (
        f"{_casefold_sql('entity_name')}, {_casefold_sql(scope)}"
        if ignore_case
        else f"entity_name, {scope}"
    )
    return f"""
    screened_{table} as (
        select *, case when row_id is null then null when {is_missing} then 'missing' when {has_invalid_text} then 'bad_text'
                       when {is_orphan or "false"} then 'orphan' end as first_fault
        from everything where entity = '{table}'),
    keyed_{table} as (
        select *, coalesce(first_fault, case when 1 < row_number() over (
            partition by first_fault, {", ".join(_PRIMARY_KEYS[table])} order by row_id nulls first)
            then 'duplicate_key' end) as fault
        from screened_{table}),
    judged_{table} as (
        select *, coalesce(fault, case when row_id is not null and entity_name is not null and {scope} is not null
            and 1 < row_number() over (partition by fault, {unique_key} order by row_id nulls first)
            then 'duplicate_name' else 'accepted' end) as verdict
        from keyed_{table})"""


SOURCE_STORE_BUILD = " union all ".join(
    f"""select '{table}' as table_name, '{column}' as column_name, count(*) as row_count,
        count(*) filter ({column} is null) as null_count, count(distinct {column}) as distinct_count from {table}"""
    for table, columns in _COLUMNS.items()
    for column in columns
)

SOURCE_IMPORT_BATCH, SOURCE_IMPORT_BATCH_IGNORING_CASE = (
    f"""
    with {_STORED_AND_INCOMING}, {", ".join(_validate_import_sql(table, ignore_case) for table in _COLUMNS)},
    verdicts as ({" union all ".join(f"select row_id, verdict from judged_{table}" for table in _COLUMNS)})
    select row_id, entity, coalesce(verdict, 'bad_entity') as verdict
    from import_rows left join verdicts using (row_id)"""
    for ignore_case in (False, True)
)

SOURCE_APPLY_EDITS = " union all ".join(
    f"""select '{table}' as table_name, count(*) filter (was is null) as inserted,
        count(*) filter (was is not null and now is not null and was is distinct from now) as updated,
        count(*) filter (now is null) as deleted, (select count(*) from {edited_sql}) as row_count
        from (select distinct *, t as was from {table} t)
        full join (select *, t as now from {edited_sql} t) using ({", ".join(_PRIMARY_KEYS[table])})"""
    for table, edited_sql in EDITED.items()
)


def _validate_upserts_sql(table: str) -> str:
    primary_key = ", ".join(_PRIMARY_KEYS[table])
    scope = _UNIQUE_NAME_SCOPES.get(table, "null")
    null_checks = [f"{column} is null" for column in _PRIMARY_KEYS[table]]
    null_checks += [
        f"not is_delete and {column} is null"
        for column in _REQUIRED_NON_KEY_COLUMNS.get(table, [])
    ]
    is_orphan = " or ".join(
        f"""{parent}_id is not null and {parent}_id not in (select {parent}_id from {parent}
            union select {parent}_id from written_{parent} where not is_delete and verdict = 'accepted')"""
        for parent in _PARENT_TABLES.get(table, [])
    )
    return f"""
    screened_{table} as (
        select *, if(not is_delete and entity_name is not null and {scope} is not null,
                     [entity_name, {scope}::varchar], null) as claim,
               case when {" or ".join(null_checks)} then 'missing'
                    when not is_delete and ({_invalid_text_sql(table)}) then 'bad_text' end as first_fault
        from edits where entity = '{table}'),
    holders_{table} as (
        select [entity_name, {scope}::varchar] as held, {_PRIMARY_KEYS[table][0]} as holder from everything
        where entity = '{table}' and row_id is null),
    latest_{table} as (
        select *, coalesce(first_fault, case
            when 1 < row_number() over (partition by first_fault, {primary_key} order by edited_at desc, edit_id desc)
                then 'superseded'
            when not is_delete and ({is_orphan or "false"}) then 'orphan'
            when exists (from holders_{table} where held = claim and holder != {_PRIMARY_KEYS[table][0]})
                then 'duplicate_name' end) as fault
        from screened_{table}),
    written_{table} as materialized (
        select *, coalesce(fault, if(claim is not null and 1 < row_number() over (
            partition by fault, claim order by edited_at, edit_id), 'duplicate_name', 'accepted')) as verdict
        from latest_{table})"""


def _validate_deletes_sql(table: str) -> str:
    children = (child for child, parents in _PARENT_TABLES.items() if table in parents)
    has_child_rows = " or ".join(
        f"{table}_id in (select {table}_id from surviving_{child})"
        for child in children
    )
    is_referenced = (
        f"{table}_id in (select {table}_id from {table}) and ({has_child_rows})"
        if has_child_rows
        else "false"
    )
    return f"""
    judged_{table} as materialized (
        select * replace (if(verdict = 'accepted' and is_delete and {is_referenced}, 'referenced', verdict) as verdict)
        from written_{table}),
    surviving_{table} as (
        from (from everything where entity = '{table}' and row_id is null)
        anti join (from judged_{table} where verdict = 'accepted') using ({", ".join(_PRIMARY_KEYS[table])})
        union all by name from judged_{table} where verdict = 'accepted' and not is_delete)"""


_EDITED_TABLES = [*_COLUMNS][:-1]

SOURCE_APPLY_CHECKED_EDITS = f"""
with {_STORED_AND_INCOMING},
edits as (
    select *, 'listener_edits' as log_name, 'listener' as entity,
           listener_name as entity_name, created_date as entity_date from listener_edits
    union by name select *, 'entry_edits' as log_name, 'playlist_song' as entity from entry_edits
    union by name select * replace (if(entity in ('genre', 'artist', 'song', 'playlist'), entity, null) as entity),
                         'catalog_edits' as log_name from catalog_edits),
surviving_play_history as (from play_history),
{", ".join([*map(_validate_upserts_sql, _EDITED_TABLES), *map(_validate_deletes_sql, reversed(_EDITED_TABLES))])}
select log_name, edit_id, 'bad_entity' as verdict from edits where entity is null
{" ".join(f"union all select log_name, edit_id, verdict from judged_{table}" for table in _EDITED_TABLES)}"""


def _merge_by_name_sql(table: str) -> str:
    parents = _PARENT_TABLES.get(table, [])
    resolved_parent_ids = "".join(
        f""", coalesce((select arg_min(source_id, p.row_id) from merged_{parent} p
                        where p.{parent}_id = o.{parent}_id and verdict != 'rejected'),
                       (select p.{parent}_id from {parent} p where p.{parent}_id = o.{parent}_id)) as new_{parent}"""
        for parent in parents
    )
    scope, stored_scope = (
        (f"new_{parents[0]}", f"{parents[0]}_id") if parents else ("0", "0")
    )
    reject_conditions = [
        _invalid_text_sql(table),
        f"entity_name is null or {scope} is null",
    ]
    reject_conditions += [
        f"{parent}_id is not null and new_{parent} is null" for parent in parents
    ]
    reject_conditions += [
        f"{column} is null" for column in _REQUIRED_NON_KEY_COLUMNS.get(table, [])
    ]
    return f"""
    placed_{table} as (
        select *, case when is_faulty then 'rejected'
                       when stored_id is null and row_id = min(row_id) over (partition by is_faulty, name, owner)
                       then 'inserted' else 'present' end as verdict
        from (select *, {_casefold_sql("entity_name")} as name, {scope} as owner,
                     coalesce({" or ".join(reject_conditions)}, false) as is_faulty
              from (select * {resolved_parent_ids} from import_rows o where entity = '{table}'))
        left join (select name, owner, min(id) as stored_id from (
                       select {_casefold_sql(f"{table}_name")} as name, {stored_scope} as owner, {table}_id as id from {table})
                   group by all) using (name, owner)),
    merged_{table} as materialized (
        select *, if(is_faulty, null, min(id) over (partition by is_faulty, name, owner)) as source_id
        from (select *, if(verdict = 'inserted', (select coalesce(max({table}_id), 0) from {table})
                           + row_number() over (partition by verdict order by row_id), stored_id) as id
              from placed_{table}))"""


SOURCE_MERGE_BY_NAME = f"""
with {", ".join(map(_merge_by_name_sql, _UNIQUE_NAME_SCOPES))}
{" union all ".join(f"select row_id, entity, verdict, source_id from merged_{table}" for table in _UNIQUE_NAME_SCOPES)}"""


def _merge_near_duplicates_sql(table: str) -> str:
    parents = _PARENT_TABLES.get(table, [])
    remapped_keys = {
        f"{parent}_id": f"coalesce(to_{parent}, {parent}_id) as {parent}_id"
        for parent in parents
    }
    remap_cte = f"""
    redirected_{table} as (
        select {", ".join(remapped_keys.get(column, column) for column in _COLUMNS[table])},
               {" or ".join(f"to_{parent} is not null" for parent in parents) or "false"} as is_moved
        from {table} {" ".join(f"left join moves_{parent} using ({parent}_id)" for parent in parents)})"""
    if table not in _UNIQUE_NAME_SCOPES:
        return f"{remap_cte}, after_{table} as (select distinct * exclude (is_moved) from redirected_{table})"
    name = _casefold_sql(f"{table}_name")
    scope = _casefold_sql(_UNIQUE_NAME_SCOPES[table])
    return f"""{remap_cte},
    moves_{table} as (
        select {table}_id, min({table}_id) over (partition by {name}, {scope}) as to_{table} from redirected_{table}
        where {name} is not null and {scope} is not null qualify to_{table} != {table}_id),
    after_{table} as (from {table} anti join moves_{table} using ({table}_id))"""


SOURCE_MERGE_LOOKALIKES = (
    f"with {', '.join(map(_merge_near_duplicates_sql, _COLUMNS))} "
    + " union all ".join(
        f"""select '{table}' as table_name, count(*) filter (is_moved) as redirected,
        count(*) - (select count(*) from after_{table}) as removed, (select count(*) from after_{table}) as row_count
        from redirected_{table}""" for table in _COLUMNS
    )
)


def _validate_plays_sql(feed: str, plays: str, listeners: str, songs: str) -> str:
    return f"""(
    select f.*, case
        when f.listener_id is null or f.song_id is null or played_at is null then 'missing'
        when f.listener_id not in (select listener_id from {listeners}) then 'orphan'
        when f.song_id not in (select song_id from {songs}) then 'orphan'
        when h.play_date is not null then 'known'
        when row_number() over (partition by f.listener_id, f.song_id, played_at::date order by received_at) > 1
            then 'repeat'
        else 'accepted' end as verdict
    from {feed} f left join (select distinct * from {plays}) h
        on h.listener_id = f.listener_id and h.song_id = f.song_id and play_date = played_at::date)"""


_DAILY_VERDICT_COUNTS = "select received_at::date as received_date, verdict, count(*) as row_count from {} group by all"
_INITIAL_VERDICTS = _validate_plays_sql("play_feed", "play_history", "listener", "song")
_QUARANTINE = f"(select * exclude (verdict) from {_INITIAL_VERDICTS} where verdict in ('missing', 'orphan'))"

SOURCE_INGEST_PLAYS = _DAILY_VERDICT_COUNTS.format(_INITIAL_VERDICTS)
RETRY_QUARANTINED_PLAYS = _DAILY_VERDICT_COUNTS.format(
    _validate_plays_sql(_QUARANTINE, "play_history", EDITED["listener"], EDITED["song"])
)

CHECK_NOT_NULL = " union all ".join(
    f"""select row_id, entity as table_name, '{column}' as column_name from import_rows
        where entity = '{table}' and {column} is null"""
    for table, key_columns in _PRIMARY_KEYS.items()
    for column in key_columns + _REQUIRED_NON_KEY_COLUMNS.get(table, [])
)

CHECK_TEXT_VALUES = """
with texts as (
    select row_id, entity as table_name, 'entity_name' as column_name, entity_name as text from import_rows
    where entity in ('genre', 'artist', 'song', 'listener', 'playlist')
    union all select row_id, entity, 'email', email from import_rows where entity = 'listener')
select * exclude (text), 'blank' as violation, length(text)::int as text_length from texts where trim(text, ' ') = ''
union all select * exclude (text), 'too_long', length(text)::int from texts where length(text) > 100"""

CHECK_PRIMARY_KEYS = f"with {_STORED_AND_INCOMING} " + " union all ".join(
    f"""select entity as table_name, {" || '|' || ".join(f"{column}::varchar" for column in key_columns)} as key_text,
        {_COUNTS_BY_ORIGIN} from everything where entity = '{table}' and key_text is not null
        group by all having count(*) > 1"""
    for table, key_columns in _PRIMARY_KEYS.items()
)

CHECK_UNIQUE_NAMES = f"""
with {_STORED_AND_INCOMING}
select table_name, entity_name, paired_with, {_COUNTS_BY_ORIGIN} from ({_NAMES}) group by all having count(*) > 1"""


def _primary_sort_key_sql(expr: str) -> str:
    """Return SQL for the primary level of a string's Unicode sort key, which ends at the first 0x01 byte."""
    return f"regexp_extract(icu_sort_key(rtrim({expr}, ' '), 'en'), '^((?:..)*?)01', 1)"


CHECK_UNIQUE_NAMES_IGNORING_ACCENTS = f"""
with {_STORED_AND_INCOMING}
select table_name, min(n.entity_name) as entity_name, min(n.paired_with) as paired_with, {_COUNTS_BY_ORIGIN}
from ({_NAMES}) n group by table_name, {_primary_sort_key_sql("n.entity_name")}, {_primary_sort_key_sql("n.paired_with")}
having count(*) > 1"""

CHECK_LOOKALIKE_NAMES = f"""
with {_STORED_AND_INCOMING}
select table_name, lower(rtrim(entity_name, ' ')) as folded_name, lower(rtrim(n.paired_with, ' ')) as paired_with,
       count(*) as row_count, count(distinct (entity_name, n.paired_with)) as spellings
from ({_NAMES}) n group by 1, 2, 3 having spellings > 1"""

CHECK_FOREIGN_KEYS = f"with {_STORED_AND_INCOMING} " + " union all ".join(
    f"""select entity as table_name, '{parent}_id' as column_name, {parent}_id as missing_id, {_COUNTS_BY_ORIGIN}
        from everything anti join (from everything where entity = '{parent}') using ({parent}_id)
        where entity = '{table}' and {parent}_id is not null group by all"""
    for table, parents in _PARENT_TABLES.items()
    for parent in parents
)


def _iter_constraints(table: str) -> Iterator[tuple[str, str, str]]:
    """Yield the name, columns and violation predicate of each constraint on a table."""
    column_map = {get_mixed_column_name(column): column for column in _COLUMNS[table]}
    primary_key = ", ".join(column_map[column] for column in _PRIMARY_KEYS[table])
    yield "primary_key", primary_key, f"count(*) over (partition by {primary_key}) > 1"
    for column in _PRIMARY_KEYS[table] + _REQUIRED_NON_KEY_COLUMNS.get(table, []):
        yield "not_null", column_map[column], f"{column_map[column]} is null"
    for text_column in (
        column_map[column]
        for column in ("entity_name", "email")
        if column in column_map
    ):
        yield "blank", text_column, f"trim({text_column}, ' ') = ''"
        yield "too_long", text_column, f"length({text_column}) > 100"
    if unique_key := [
        column_map[column]
        for column in ("entity_name", _UNIQUE_NAME_SCOPES.get(table))
        if column in column_map
    ]:
        yield "unique", ", ".join(
            unique_key
        ), f"count({' || '.join(unique_key)}) over (partition by {', '.join(unique_key)}) > 1"
    for parent in _PARENT_TABLES.get(table, []):
        parent_ids_sql = f"select {parent}_id from {EDITED[parent]}"
        yield "foreign_key", f"{parent}_id", f"{parent}_id is not null and {parent}_id not in ({parent_ids_sql})"


_ALL_PLAYS = (
    f"(from play_history union all (from {FEED_PLAYS} except from play_history))"
)

CHECK_EDITED_SOURCE = " union all ".join(
    f"""select '{table}' as table_name, '{constraint}' as rule, '{columns}' as column_names,
        count(*) filter (is_bad) as bad_rows from (select {is_violation} as is_bad from {EDITED.get(table, _ALL_PLAYS)})"""
    for table in _COLUMNS
    for constraint, columns, is_violation in _iter_constraints(table)
)

INSERT_SONGS_IF_ABSENT = """
with new as (
    from import_rows i
    semi join artist using (artist_id)
    anti join song s on s.song_name = i.entity_name and s.artist_id = i.artist_id
    where entity = 'song' and entity_name is not null
    qualify row_id = min(row_id) over (partition by entity_name, i.artist_id))
select *, null::bigint as row_id from song
union all
select (select coalesce(max(song_id), 0) from song) + row_number() over (order by row_id),
       entity_name, artist_id, genre_id, row_id
from new"""

UPDATE_LISTENER_PROFILES = """
select listener_id, new_name as listener_name, new_email as email, created_date,
       new_name is distinct from t.listener_name or new_email is distinct from t.email as updated
from (select *, nullif(nullif(trim(listener_name, ' '), ''), 'Unknown') as new_name,
             nullif(lower(trim(email, ' ')), '') as new_email from listener) t"""

MASK_CLOSED_ACCOUNTS = f"""
select listener_id, if(e.is_delete, null, l.listener_name) as listener_name, if(e.is_delete, null, l.email) as email,
       l.created_date, coalesce(e.is_delete, false) as masked
from listener l left join {latest_edits_sql("listener_edits", "listener_id")} e using (listener_id)"""

COPY_GENRE_FROM_DONOR = """
with donors as (
    from song left join (select song_id, count(*) as plays from play_history group by all) using (song_id)
    where genre_id is not null
    qualify row_number() over (partition by artist_id order by plays desc nulls last, song_id) = 1)
select s.song_id, s.song_name, s.artist_id, coalesce(s.genre_id, d.genre_id) as genre_id, d.song_id as donor_song_id
from song s left join donors d on d.artist_id = s.artist_id and s.genre_id is null"""

PSEUDONYMIZE_LISTENERS = f"""
select listener_id, if(l.listener_name is null, null, pseudonym) as listener_name,
       if(l.email is null, null, lower(pseudonym)[3:7] || '@mail.example') as email, created_date
from (select *, {_draw("listener_id")} as h,
             'LI' || {" || ".join(f"chr((97 + h // {26**position} % 26)::int)" for position in range(6))} as pseudonym
      from listener) l"""

SAMPLE_PLAYS_PER_SONG = f"""
select *, row_number() over (
    partition by song_id order by {_draw("listener_id", "song_id", "play_date")}, listener_id, play_date) as draw_no
from play_history qualify draw_no <= (count(*) over (partition by song_id) + 5) // 10"""

ASSIGN_RANDOM_SONG = f"""
select listener_id, song_no, song_id, song_name
from (select listener_id, 1 + {_draw("listener_id")} % (select nullif(count(*), 0) from song) as song_no from listener)
left join (select *, row_number() over (order by song_id) as song_no from song) using (song_no)"""
