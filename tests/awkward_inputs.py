"""Small input tables with many edge cases. All names and emails are synthetic.

Values are sampled from small pools, so ties, duplicates, nulls, orphans and boundary dates often occur together.
"""

import random
from datetime import timedelta

from tests.support import at, day

NAMES = [
    "Ada",
    "ada",
    "Ada ",
    " Ada",
    "Unknown",
    "Zoë",
    "Zoë",
    "\U0001f3b5",
    "Ａ",
    "a\tb",
    "it's",
    "Ж",
    "ж",
]
EMAILS = [
    "a@x.example",
    "A@X.example ",
    "b@x.example",
    "c@x.example",
    "d@x.example",
    "Unknown",
    " ",
    None,
]
BAD_TEXTS = ["", "   ", "\t", "x" * 100, "x" * 101, " " * 101, "\U0001f3b5" * 100]

EDGE_DAYS = [
    day(text)
    for text in (
        "1970-01-01 1999-12-31 2000-01-01 2024-02-29 2024-06-14 2024-06-15 2024-09-08 2024-11-14 2024-11-15 "
        "2024-12-31 2025-01-01 2025-03-14 2025-03-15 2025-03-31 2025-04-01 2025-04-30 2025-05-01 2025-05-14 "
        "2025-05-15 2025-05-29 2025-05-30 2025-05-31 2025-06-01 2025-06-15 2025-06-16 2025-07-01 2025-07-02 "
        "2079-01-01 2079-01-02"
    ).split()
]
EDGE_TIMES = [
    timedelta(seconds=seconds)
    for seconds in (-31, -30, 0, 29.999999, 30, 1800, 1800.000001, 86400)
]


def make_edge_case_tables(seed):
    """Return rows for every input table except trials."""
    choice = random.Random(seed).choice
    genres = [1, 2, 3, 4, 10, 15, 16]
    artists = [1, 2, 3, 4, 5, 6, 2**40]
    songs = [*range(1, 20), 2**62]
    listeners = [*range(1, 12), 2**33]
    playlists = list(range(1, 12))

    def random_id(valid_ids):
        return choice([*valid_ids, 77, 78])

    def maybe_null(value):
        return choice([value] * 7 + [None])

    def random_name():
        return maybe_null(choice(NAMES))

    def random_signup_date():
        return choice(EDGE_DAYS[3:27])

    def random_timestamp(dates):
        return at(choice(dates).isoformat()) + choice(EDGE_TIMES)

    def make_change_log(num_edits, dates, make_values):
        edits = [
            (
                seq_no,
                random_timestamp(dates),
                choice([False, False, True]),
                *make_values(),
            )
            for seq_no in range(1, num_edits + 1)
        ]
        return edits[::-1] + edits[::5]

    def random_entity_ids():
        return [
            maybe_null(random_id(valid_ids))
            for valid_ids in (genres, artists, songs, listeners, playlists)
        ]

    def random_import_ids():
        return [choice([value, choice(range(80, 90))]) for value in random_entity_ids()]

    def make_play_event(event_id):
        played_at = random_timestamp(choice([june_dates, june_dates, EDGE_DAYS]))
        return (
            event_id,
            maybe_null(choice([0, 77, *listeners[:5]])),
            maybe_null(random_id(songs[:6])),
            maybe_null(played_at),
            random_timestamp(june_dates),
        )

    june_dates = [
        day("2025-06-16"),
        day("2025-06-17"),
        day("2025-06-22"),
        day("2025-06-30"),
    ]
    catalog_entities = ["genre", "artist", "song", "playlist", "Song"]
    entities = [*catalog_entities, "listener", "playlist_song", "play_history", None]
    play_events = [make_play_event(event_id) for event_id in range(250)]
    return {
        "genre": list(zip(genres, NAMES)),
        "artist": list(zip(artists, NAMES[2:])),
        "song": [
            (
                song,
                random_name(),
                maybe_null(random_id(artists)),
                maybe_null(random_id(genres)),
            )
            for song in songs
        ],
        "listener": [
            (listener, random_name(), choice(EMAILS), random_signup_date())
            for listener in listeners
        ],
        "playlist": [
            (playlist, random_name(), maybe_null(random_id(listeners[:5])))
            for playlist in playlists
        ],
        "playlist_song": sorted(
            {(random_id(playlists), random_id(songs)) for _ in range(90)}
        ),
        "play_history": sorted(
            {
                (random_id(listeners), random_id(songs), choice(EDGE_DAYS))
                for _ in range(200)
            }
        ),
        "listener_edits": make_change_log(
            70,
            EDGE_DAYS[3:25],
            lambda: (
                random_id(listeners[2:]),
                random_name(),
                choice(EMAILS),
                random_signup_date(),
            ),
        ),
        "catalog_edits": make_change_log(
            60,
            june_dates,
            lambda: (choice(catalog_entities), *random_entity_ids(), random_name()),
        ),
        "entry_edits": make_change_log(
            90, june_dates, lambda: (random_id(playlists), random_id(songs[:6]))
        ),
        "play_feed": play_events + play_events[::9],
        "import_rows": [
            (
                row_no,
                choice(entities),
                *random_import_ids(),
                maybe_null(choice(NAMES * 2 + BAD_TEXTS)),
                choice(EMAILS),
                maybe_null(random_signup_date()),
            )
            for row_no in range(400, 0, -1)
        ],
    }
