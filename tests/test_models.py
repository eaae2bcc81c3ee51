"""Accuracy tests for approximate aggregations and models. All names and emails are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.models import accounts
from playmart.models.accounts import (
    DOUBT,
    _link_by_shared_songs,
    find_duplicate_accounts,
)
from playmart.models.genre import predict_genres
from playmart.models.lapse import predict_lapse
from playmart.models.recommend import recommend_songs
from playmart.models.segments import segment_listeners
from playmart.plans import insights
from playmart.plans.dates import AS_OF, MONTH_BEFORE
from playmart.sources.extracts import Extracts
from tests.awkward_inputs import make_edge_case_tables
from tests.support import (
    at,
    database,
    day,
    make_df,
    make_inputs,
    collect_sorted_rows,
    write_inputs,
)

with_edge_case_inputs = pytest.mark.parametrize(
    "sample", ["sample", "awkward"], indirect=True
)


@pytest.fixture
def sample(request, data_root, tmp_path):
    if getattr(request, "param", None) == "awkward":
        return write_inputs(tmp_path, **make_edge_case_tables(seed=8))
    return str(data_root / "sf0.01")


@pytest.fixture
def ask(spark, sample):
    """Run a plan on the sample data and return a function that runs SQL against its ``result`` and inputs."""

    def run_plan(plan):
        connection = database(sample)
        connection.register("result", plan(spark, sample).toArrow())
        return lambda sql: connection.execute(sql).fetchall()

    return run_plan


@with_edge_case_inputs
def test_audience_estimates_are_within_tolerance_and_play_counts_are_exact(ask):
    rows = ask(insights.approx_artist_audience)("""
        select play_count = plays, abs(listeners - truth), truth
        from (select artist, coalesce(month, 'all') as span, count(*) as plays, count(distinct listener_id) as truth
              from (select *, coalesce(artist_id, 0) as artist, strftime(play_date, '%Y-%m') as month
                    from play_history join song using (song_id))
              group by artist, rollup (month))
        full join result on artist = artist_id and span = period""")
    assert all(
        plays_match and error <= max(2, 0.05 * true_count)
        for plays_match, error, true_count in rows
    )


@with_edge_case_inputs
def test_approx_quantiles_are_observed_values_within_rank_tolerance(ask):
    rows = ask(insights.approx_monthly_play_quantiles)(
        """
        select list(plays), active_listeners, p50, p90, p99
        from (select listener_id, strftime(play_date, '%Y-%m') as month, count(*) as plays
              from play_history group by all)
        full join result using (month) group by month, active_listeners, p50, p90, p99"""
    )
    for counts, active_listeners, *estimates in rows:
        assert active_listeners == len(counts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in counts
            min_rank = np.mean(np.array(counts) < estimate)
            max_rank = np.mean(np.array(counts) <= estimate)
            assert min_rank - 0.002 <= quantile <= max_rank + 0.002


def test_recommendations_exclude_played_songs_and_beat_popularity_baseline_on_holdout(
    ask,
):
    sql = ask(insights.recommend_songs)
    sql(
        f"""create table heard as
            select distinct listener_id, song_id from play_history where play_date < '{MONTH_BEFORE}'"""
    )
    sql(
        """create table popular as
           from (select distinct listener_id from heard)
           join (select song_id, count(*) as audience from heard group by all) on true
           anti join heard using (listener_id, song_id)
           qualify row_number() over (partition by listener_id order by audience desc, song_id) <= 10"""
    )
    hits_query = (
        "select count(*) from {} semi join play_history using (listener_id, song_id)"
    )
    sizes_query = "select listener_id, count(distinct song_id), count(*) from {} group by all order by all"
    assert sql("from result semi join heard using (listener_id, song_id)") == []
    assert (
        sql(
            "from result qualify score > lag(score) over (partition by listener_id order by place)"
        )
        == []
    )
    assert sql(sizes_query.format("result")) == sql(sizes_query.format("popular"))
    assert (
        sql(hits_query.format("result"))[0][0]
        >= 1.5 * sql(hits_query.format("popular"))[0][0]
    )


def test_recommendation_count_is_limited_by_unplayed_songs(spark):
    songs_played = {1: range(14), 2: range(11), 3: [0], 4: [0, 13]}
    plays = [
        (listener, song, day("2025-01-01"))
        for listener, songs in songs_played.items()
        for song in songs
    ]
    history_df = make_inputs(spark, play_history=[*plays, (5, 99, AS_OF)])[
        "play_history"
    ]
    recommendations = collect_sorted_rows(
        recommend_songs(history_df, MONTH_BEFORE), "listener_id", "place", "song_id"
    )
    expected_ranks = [
        (listener, n + 1)
        for listener, count in ((2, 3), (3, 10), (4, 10))
        for n in range(count)
    ]
    assert [row[:2] for row in recommendations] == expected_ranks
    assert all(
        song < 14 and song not in songs_played[listener]
        for listener, _, song in recommendations
    )


def test_genre_prediction_beats_majority_class_baseline(ask):
    sql = ask(insights.predict_song_genre)
    ((accuracy, baseline),) = sql("""select avg((predicted_genre_id = genre_id)::int),
        avg((genre_id = (select mode(genre_id) from song))::int) from result""")
    assert accuracy >= baseline + 0.4
    assert (
        sql(
            """select count(*) from result
        where confidence between 0 and 1 and predicted_genre_id in (select genre_id from song)"""
        )
        == sql("select count(*) from song")
    )


def test_genre_prediction_has_no_label_leakage(spark):
    def predict_with_label(genre_id):
        rows = make_edge_case_tables(seed=7)
        rows["song"][0] = (1, "Relabelled", 1, genre_id)
        tables = make_inputs(spark, **rows)
        predictions_df = predict_genres(
            tables["song"], tables["playlist_song"], tables["play_history"]
        )
        return collect_sorted_rows(
            predictions_df.where("song_id = 1"), "predicted_genre_id", "confidence"
        )

    assert predict_with_label(None) == predict_with_label(2) == predict_with_label(999)


def test_isolated_song_falls_back_to_most_common_genre_of_other_songs(spark):
    tables = make_inputs(
        spark, song=[(1, None, None, 5), (2, None, None, 6), (3, None, None, None)]
    )
    predictions_df = predict_genres(
        tables["song"], tables["playlist_song"], tables["play_history"]
    )
    assert collect_sorted_rows(predictions_df) == [
        (1, 5, 6, 0.0),
        (2, 6, 5, 0.0),
        (3, None, 5, 0.0),
    ]


def area_under_roc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_lapse_prediction_is_accurate_without_future_data_leakage(spark, sample):
    tables = Extracts(spark, sample)
    full, past_only = (
        predict_lapse(tables["listener"], plays_df, MONTH_BEFORE, AS_OF)
        .orderBy("listener_id")
        .toPandas()
        for plays_df in (
            tables["play_history"],
            tables["play_history"].where(F.col("play_date") < MONTH_BEFORE),
        )
    )
    assert area_under_roc(full.lapse_probability, full.lapsed) >= area_under_roc(
        full.days_silent, full.lapsed
    )
    assert ((full.lapse_probability - full.lapsed) ** 2).mean() < 0.7 * full.lapsed.var(
        ddof=0
    )
    assert list(past_only.lapse_probability) == pytest.approx(
        list(full.lapse_probability), abs=1e-9
    )


def test_inactive_days_and_lapse_label_at_period_boundaries(spark):
    dates = {
        1: ["2025-05-14", "2025-06-15"],
        2: ["1970-01-01", "2025-06-16"],
        3: ["2025-05-15"],
        9: ["2025-01-01"],
    }
    tables = make_inputs(
        spark,
        listener=[(listener, None, None, AS_OF) for listener in (1, 2, 3, 4)],
        play_history=[
            (listener, 1, day(date_str))
            for listener, days in dates.items()
            for date_str in days
        ],
    )
    predictions = collect_sorted_rows(
        predict_lapse(tables["listener"], tables["play_history"], MONTH_BEFORE, AS_OF)
    )
    assert [row[:3] for row in predictions] == [(1, 1, False), (2, 20223, True)]
    assert all(0 < row[3] < 1 for row in predictions)


def test_same_genre_mix_shares_a_segment_and_null_genre_is_a_separate_category(spark):
    songs_played = {1: [1], 2: [1, 2, 99], 3: [3], 4: [99]}
    tables = make_inputs(
        spark,
        song=[(1, None, None, 2**40), (2, None, None, 2**40), (3, None, None, None)],
        play_history=[
            (listener, song, AS_OF)
            for listener, songs in songs_played.items()
            for song in songs
        ],
    )
    first, second, third = collect_sorted_rows(
        segment_listeners(tables["play_history"], tables["song"])
    )
    assert [first[:2], second[:2], third[:2]] == [(1, 1), (2, 2), (3, 1)]
    assert first[2] == second[2] != third[2]


def test_segments_are_compact_and_listeners_are_assigned_to_nearest_centroid(ask):
    sql = ask(insights.listener_taste_segments)
    counts = sql(
        """select dense_rank() over (order by listener_id) - 1, coalesce(genre_id, 0), count(*)
        from play_history join song using (song_id) group by listener_id, genre_id"""
    )
    play_counts, segments = np.array(
        sql("select play_count, segment from result order by listener_id")
    ).T
    listeners, genres, plays = np.array(counts).T
    vectors = np.zeros((len(segments), genres.max() + 1))
    vectors[listeners, genres] = plays
    assert list(vectors.sum(axis=1)) == list(play_counts)

    vectors /= play_counts[:, None]
    centroids = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.98
    assert (
        distances[np.arange(len(segments)), segments].sum()
        <= 0.65 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_duplicate_accounts_are_matched_despite_typos_without_false_positives(spark):
    profiles = {
        1: ("Maren Holloway", "maren.holloway@x.example"),
        2: ("HOLOWAY, Marén", "MarenHolloway+music@y.example"),
        3: ("Maren Holoway", "maren.holoway@x.example"),
        4: ("Tobias Quill", "namesake@x.example"),
        5: ("Tobias Quill", "tq@x.example"),
        6: ("Tobias Quil", None),
        7: ("Ines Varga", "first@x.example"),
        8: ("Ines Varga", "second@y.example"),
        9: ("Old Handle", "kept.in.history@x.example"),
        10: (None, "current@x.example"),
        11: ("Jan", "j@x.example"),
        12: ("Jon", "j@y.example"),
        **{
            100 + n: (name, "none@x.example")
            for n, name in enumerate(["Unknown", "Ann Common", None] * 12)
        },
    }
    song_by_listener = {4: 1, 5: 2, 6: 2, 7: 3, 8: 4}
    tables = make_inputs(
        spark,
        listener=[
            (listener, *profile, AS_OF) for listener, profile in profiles.items()
        ],
        listener_edits=[
            (1, at("2025-01-01"), False, 10, None, "kept.in.history@x.example", AS_OF)
        ],
        play_history=[
            (*pair, play_date)
            for pair in song_by_listener.items()
            for play_date in (MONTH_BEFORE, AS_OF)
        ],
    )
    assert collect_sorted_rows(
        find_duplicate_accounts(
            tables["listener"], tables["listener_edits"], tables["play_history"]
        )
    ) == [
        (1, 1, 3, "similar_name"),
        (2, 1, 3, "similar_mailbox, similar_name"),
        (3, 1, 3, "similar_mailbox"),
        (5, 5, 2, "same_habits"),
        (6, 5, 2, "same_habits"),
        (9, 9, 2, "same_email"),
        (10, 9, 2, "same_email"),
    ]


@pytest.mark.parametrize("strangers", [100, 10_000])
def test_duplicate_accounts_are_matched_regardless_of_cluster_and_population_size(
    spark, strangers
):
    rng = random.Random(6)

    def random_word():
        return "".join(rng.choices("abcdefghijklmnop", k=8))

    people = {
        1: [("Maren Holloway", "maren@x.example")] * 5,
        10: [("Tobias Quill", "tobias.quill@x.example")] * 50,
        70: [("Ines Varga", "john@a.example"), ("Nadia Brandt", "john@a.example")],
        80: [
            ("Oskar Lindqvist", "first@x.example"),
            ("Oskar Lindkvist", "second@y.example"),
        ],
        90: [("Ann Common", f"pocketful@host{n}.example") for n in range(6)],
    }
    duplicates = {
        person + n: (person, *profile)
        for person, rows in people.items()
        for n, profile in enumerate(rows)
    }
    emails = ["none@x.example", "john@{}.example", *["{}@x.example"] * 8]
    unrelated = [
        (f"{random_word()} {random_word()}" if n % 7 else "Ann Common", emails[n % 10])
        for n in range(strangers)
    ]
    listeners = [
        (listener, name, email, AS_OF)
        for listener, (_, name, email) in duplicates.items()
    ]
    listeners += [
        (1000 + n, name, email.format(random_word()), AS_OF)
        for n, (name, email) in enumerate(unrelated)
    ]
    # Accounts 80 and 81 have different top songs and overlap only on songs that each played once.
    plays = [
        (listener, song, AS_OF) for listener in (80, 81) for song in range(500, 510)
    ]
    plays += [
        (80 + song % 2, song, play_date)
        for song in range(800, 804)
        for play_date in (MONTH_BEFORE, AS_OF)
    ]
    plays += [
        (1000 + n, song, AS_OF)
        for n in range(strangers)
        for song in [0, *rng.sample(range(1, 2000), 12)]
    ]

    tables = make_inputs(spark, listener=listeners, play_history=plays)
    matches_df = find_duplicate_accounts(
        tables["listener"], tables["listener_edits"], tables["play_history"]
    )
    assert dict(collect_sorted_rows(matches_df, "listener_id", "person_id")) == {
        listener: row[0] for listener, row in duplicates.items()
    }


def test_shared_song_match_is_found_among_thousands_of_earlier_same_name_accounts(
    spark,
):
    listeners = [(n, "Ann Common", None, AS_OF) for n in range(2000)]
    listeners += [
        (5000, "Ann Common", "pocketful@x.example", AS_OF),
        (5001, "Ann Common", "zigzag@y.example", AS_OF),
    ]
    # Each song that the pair shares was also played by an account with the same name and a lower ID.
    plays = [
        (n, song, AS_OF)
        for n in range(2000)
        for song in [0, *range(10 * n + 1, 10 * n + 11)]
    ]
    plays += [
        (listener, 10 * n + 1, AS_OF) for listener in (5000, 5001) for n in range(10)
    ]
    tables = make_inputs(spark, listener=listeners, play_history=plays)
    matches_df = find_duplicate_accounts(
        tables["listener"], tables["listener_edits"], tables["play_history"]
    )
    assert collect_sorted_rows(matches_df) == [
        (5000, 5000, 2, "same_habits"),
        (5001, 5000, 2, "same_habits"),
    ]


def test_shared_song_links_match_brute_force_scoring_within_blocks(spark, monkeypatch):
    monkeypatch.setattr("playmart.models.accounts._LOOKALIKES_PER_SALT", 4)
    rng = random.Random(4)
    popularity = [1 / (song + 1) for song in range(300)]
    songs_played = {
        n: set(rng.choices(range(300), popularity, k=rng.choice([2, 6, 20, 90])))
        for n in range(400)
    }
    blocks = [
        range(150),
        range(100, 130),
        *(range(n, n + 3) for n in range(140, 300, 2)),
    ]
    listener_counts = Counter(song for songs in songs_played.values() for song in songs)
    expected = set()
    for block in blocks:
        for pair in combinations(block, 2):
            smaller, larger = sorted((songs_played[n] for n in pair), key=len)
            activity = max(1, len(larger) / (listener_counts.total() / 400))
            weights = {
                song: -math.log(
                    min(1, max(listener_counts[song] - 1, 1) / 400 * activity)
                )
                for song in smaller
            }
            shared_weight = sum(weights[song] for song in smaller & larger)
            if shared_weight >= 0.3 * sum(
                weights.values()
            ) and shared_weight > math.log((len(block) - 1) / DOUBT):
                expected.add(pair)

    members = [
        (n, block_id, len(block))
        for block_id, block in enumerate(blocks)
        for n in block
    ]
    plays_df = make_df(
        spark,
        "listener_id bigint, song_id bigint",
        [(n, song) for n in songs_played for song in songs_played[n]],
    )
    links_df = _link_by_shared_songs(
        make_df(spark, "listener_id bigint, circle bigint, lookalikes int", members),
        plays_df,
        400,
        DOUBT,
    )
    assert len(expected) > 20 and collect_sorted_rows(
        links_df, "first_id", "listener_id"
    ) == sorted(expected)


def test_most_candidate_pairs_in_a_large_block_are_pruned_before_scoring(
    spark, monkeypatch
):
    def record_counts(pairs_df, *bounds, original=accounts._within_reach):
        remaining_df = original(pairs_df, *bounds)
        counts.extend([pairs_df.count(), remaining_df.count()])
        return remaining_df

    monkeypatch.setattr(accounts, "_within_reach", record_counts)
    rng, counts = random.Random(7), []
    songs_played = {n: rng.sample(range(4000), 30) for n in range(3000)}
    songs_played[1][:15] = songs_played[0][:15]
    block_df = make_df(
        spark,
        "listener_id bigint, circle bigint, lookalikes int",
        [(n, 1, len(songs_played)) for n in songs_played],
    )
    plays_df = make_df(
        spark,
        "listener_id bigint, song_id bigint",
        {(n, song) for n in songs_played for song in songs_played[n]},
    )
    assert collect_sorted_rows(
        _link_by_shared_songs(block_df, plays_df, len(songs_played), DOUBT)
    ) == [(1, 0)]
    assert counts[0] > 500_000 and counts[1] < 300


def test_trial_account_matching_meets_precision_and_recall_thresholds(spark, tmp_path):
    rng = random.Random(11)
    members = []
    trials = []
    plays = {}
    person_by_listener = {}

    def random_word():
        return "".join(rng.choices("abcdefghiklmnoprstuv", k=7))

    def add_typo(text):
        index = rng.randrange(6)
        return f"{text[:index]}{rng.choice('qwxyz')}{text[index + 1 :]}"

    def random_songs():
        return [*range(5), *rng.sample(range(5, 5000), 35)]

    def add_account(table, name, email, songs, person=None):
        table.append((listener := len(person_by_listener) + 1, name, email, AS_OF))
        plays[listener], person_by_listener[listener] = songs, person or listener
        return listener

    for _ in range(600):
        add_account(
            members,
            f"{random_word()} {random_word()}",
            f"{random_word()}@x.example",
            random_songs(),
        )
    perturbations = [
        lambda name, email: (name, email),
        lambda name, email: (add_typo(name), email),
        lambda name, email: (name, add_typo(email)),
        lambda name, email: (add_typo(name), add_typo(email)),
        lambda name, email: (name, email.replace("@x", "@y")),
        lambda name, email: (name, f"{random_word()}@y.example"),
        lambda name, email: (f"{random_word()} {random_word()}", email),
        lambda name, email: (", ".join(reversed(name.upper().split())), None),
    ]
    for (person, *profile, _), perturb in zip(
        members[:160], perturbations * 20, strict=True
    ):
        songs = (
            rng.sample(plays[person], 12) + random_songs()[-8:] if person % 25 else []
        )
        add_account(trials, *perturb(*profile), songs, person)
    # Non-matches that share only a name, songs, the placeholder email or a real email (as in a household).
    for person, name, email, _ in members[200:260]:
        add_account(trials, name, f"{random_word()}@x.example", random_songs())
        add_account(
            trials,
            f"{random_word()} {random_word()}",
            "none@x.example" if person % 6 else email,
            plays[person],
        )
    # Transitive matches: each trial adds a typo to the previous name and replaces a quarter of the songs.
    name, songs, chain = f"{random_word()} {random_word()}", random_songs(), []
    for _ in range(30):
        name, songs = (
            " ".join(reversed(add_typo(name).split())),
            songs[10:] + random_songs()[-10:],
        )
        chain.append(
            add_account(
                trials,
                name,
                f"{random_word()}@y.example",
                songs,
                min(chain, default=None),
            )
        )

    def make_play_rows(table):
        return {
            (listener, song, AS_OF)
            for listener, *_ in table
            for song in plays[listener]
        }

    def get_matching_pairs(person_ids):
        return {
            (left, right)
            for left, right in combinations(sorted(person_ids), 2)
            if person_ids[left] == person_ids[right]
        }

    tables = {"listener": members, "play_history": make_play_rows(members)}
    input_dir = write_inputs(
        tmp_path, **tables, trial_listener=trials, trial_plays=make_play_rows(trials)
    )
    matches_df = insights.match_trial_accounts(spark, input_dir)
    chain_df = matches_df.where(F.col("listener_id").isin(chain))
    assert (
        collect_sorted_rows(chain_df, "person_id", "trial_count", "is_trial")
        == [(chain[0], 30, True)] * 30
    )
    predicted = get_matching_pairs(
        dict(collect_sorted_rows(matches_df, "listener_id", "person_id"))
    ) - set(combinations(chain, 2))
    expected = get_matching_pairs(person_by_listener) - set(combinations(chain, 2))
    assert len(predicted & expected) >= 0.95 * len(expected) and len(
        predicted & expected
    ) >= 0.9 * len(predicted)


def test_models_support_thousands_of_genres(spark):
    songs = [(song, None, song // 3, 2**40 + song // 3) for song in range(15_000)]
    plays = [
        (listener, listener % 8 * 3 + n, AS_OF)
        for listener in range(400)
        for n in range(3)
    ]
    plays += [(listener, 37 * listener + 30, AS_OF) for listener in range(400)]
    tables = make_inputs(spark, song=songs, play_history=plays)
    predictions_df = predict_genres(
        tables["song"], tables["playlist_song"], tables["play_history"]
    )
    assert predictions_df.where("predicted_genre_id = genre_id").count() >= 0.95 * len(
        songs
    )
    segments = collect_sorted_rows(
        segment_listeners(tables["play_history"], tables["song"]),
        "listener_id",
        "segment",
    )
    assert (
        len({(listener % 8, segment) for listener, segment in segments})
        == len(set(dict(segments).values()))
        == 8
    )


def make_unrelated_profiles(spark, count):
    rng = random.Random(3)
    words = [
        ["".join(rng.choices("abcdefghiklmnoprstuv", k=8)) for _ in range(3)]
        for _ in range(count)
    ]
    rows = [
        (n + 1, f"{first} {last}", f"{local_part}@x.example")
        for n, (first, last, local_part) in enumerate(words)
    ]
    return make_df(
        spark, "listener_id bigint, listener_name string, email string", rows
    )


def test_only_spellings_that_can_link_accounts_are_compared(spark, monkeypatch):
    def record_counts(names_df, mailboxes_df, original=accounts._circles):
        counts.extend([names_df.count(), mailboxes_df.count()])
        return original(names_df, mailboxes_df)

    monkeypatch.setattr(accounts, "_circles", record_counts)
    candidates = [
        (901, "Odile Varnas", "kw7zq@x.example"),
        (902, "Odile Vornas", "kw7zq@y.example"),
    ]
    candidates += [(903, "Teodor Quill", None), (904, "Teodor Quill", None)]
    profiles_df = make_unrelated_profiles(spark, 200).union(
        make_df(spark, "id bigint, name string, email string", candidates)
    )
    counts, empty_tables = [], make_inputs(spark)
    matches_df = find_duplicate_accounts(
        profiles_df, empty_tables["listener_edits"], empty_tables["play_history"]
    )
    assert collect_sorted_rows(matches_df) == [
        (901, 901, 2, "similar_name"),
        (902, 901, 2, "similar_name"),
    ]
    assert counts == [4, 2]


def test_placeholder_detection_generates_typo_variants_only_for_widely_shared_emails(
    spark, monkeypatch
):
    def record_counts(profiles_df, *options, original=accounts._with_typos):
        counts.append(profiles_df.count())
        return original(profiles_df, *options)

    monkeypatch.setattr(accounts, "_with_typos", record_counts)
    counts = []
    email = F.expr("if(listener_id <= 5, 'none@x.example', email)")
    profiles_df = accounts._normalize_profiles(
        make_unrelated_profiles(spark, 200).withColumn("email", email), 6, 5
    )
    assert collect_sorted_rows(profiles_df.where("address IS NULL"), "listener_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert counts == [5]
