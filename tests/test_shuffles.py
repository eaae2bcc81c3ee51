"""Check that plays are not shuffled or sorted unnecessarily. All names and emails are synthetic."""

import pytest

from playmart.insights.charts import monthly_rollup
from playmart.models import segments
from playmart.plans.dates import FIRST_RUN
from playmart.sources.model import PLAY_KEY_COLUMNS, PLAY_HISTORY
from playmart.sources.rewrite import delete_keys
from playmart.sources.store import TableStore
from playmart.warehouse import ledger, lookups
from playmart.warehouse.load import load_warehouse
from playmart.warehouse.run import LoadRun
from tests.support import day, make_df, make_inputs, collect_sorted_rows

DAYS = [day(f"2025-05-{number}") for number in range(10, 20)]
PLAYS = [
    (listener, song, play_date)
    for listener in (1, 2)
    for song in (10, 20)
    for play_date in DAYS
]
ORPHAN_PLAYS = [(1, 99, DAYS[0]), (9, 10, DAYS[0])]


@pytest.fixture(scope="module")
def source(spark):
    return make_inputs(
        spark,
        genre=[(1, "Folk")],
        artist=[(1, "Ada")],
        song=[(10, "Intro", 1, 1), (20, None, 1, 1)],
        listener=[(1, "Bo", "bo@x.example", DAYS[0]), (2, "Cy", None, DAYS[0])],
        play_history=PLAYS + ORPHAN_PLAYS,
    )


@pytest.fixture(scope="module")
def star(spark, source, tmp_path_factory):
    return load_warehouse(
        spark, source, tmp_path_factory.mktemp("warehouse"), FIRST_RUN
    ).loaded()


@pytest.fixture
def plan_of(capsys, configure):
    """Disable auto-broadcast and return a function that captures a DataFrame's physical plan."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_replay_excludes_unknown_listeners_without_shuffling_plays(
    spark, source, star, plan_of
):
    incoming_df = source["play_history"].union(
        make_df(spark, PLAY_HISTORY.ddl, [(None, 10, DAYS[0]), PLAYS[0]])
    )
    plays_df = LoadRun(
        source | {"play_history": incoming_df}, star, FIRST_RUN, replay_history=True
    ).plays
    assert "Exchange hashpartitioning" not in plan_of(plays_df)
    assert collect_sorted_rows(plays_df, *PLAY_KEY_COLUMNS) == sorted(
        [*PLAYS, PLAYS[0], ORPHAN_PLAYS[0]]
    )


def test_pending_plays_are_identified_without_shuffling_plays(source, star, plan_of):
    assert "Exchange hashpartitioning" not in plan_of(
        ledger._with_ready_flag(star, source["play_history"])
    )
    assert collect_sorted_rows(star[ledger.WAITING_PLAYS.name]) == ORPHAN_PLAYS


def test_large_dimension_lookup_avoids_sort_merge_join(
    source, star, plan_of, monkeypatch
):
    monkeypatch.setattr(lookups, "last_key", lambda *_: 10**7)
    facts_df = lookups.play_facts(star, source["play_history"], FIRST_RUN)
    assert "SortMergeJoin" not in plan_of(facts_df)
    assert collect_sorted_rows(facts_df) == collect_sorted_rows(
        star["fact_play_history"]
    )


def test_source_id_lookup_avoids_sort_merge_join(star, plan_of, monkeypatch):
    monkeypatch.setattr(lookups, "last_key", lambda *_: 10**7)
    plays_df = lookups.get_plays_with_source_ids(star, star["fact_play_history"])
    assert "SortMergeJoin" not in plan_of(plays_df)
    assert collect_sorted_rows(plays_df, *PLAY_KEY_COLUMNS) == PLAYS


def test_deleting_a_small_key_set_avoids_hash_shuffle(
    spark, source, tmp_path, plan_of, monkeypatch
):
    with TableStore(spark, tmp_path).change() as transaction:
        transaction.create(PLAY_HISTORY)
        transaction.append("play_history", source["play_history"])
        remaining_dfs = []
        monkeypatch.setattr(
            transaction,
            "replace_partitions",
            lambda _name, _partitions, df: remaining_dfs.append(df),
        )
        delete_keys(transaction, "play_history", source["listener"], "listener_id")
        assert "Exchange hashpartitioning" not in plan_of(remaining_dfs[0])
        assert (
            collect_sorted_rows(remaining_dfs[0], *PLAY_KEY_COLUMNS) == ORPHAN_PLAYS[1:]
        )


def test_segment_features_are_computed_without_sorting_plays(
    source, plan_of, monkeypatch
):
    def capture_plan(features_df):
        plans.append(plan_of(features_df))
        return features_df.limit(0)

    plans = []
    monkeypatch.setattr(segments, "materialize", capture_plan)
    segments.segment_listeners(source["play_history"], source["song"])
    (song_join,) = (line for line in plans[0].splitlines() if "Inner" in line)
    assert "ShuffledHashJoin" in song_join and "BuildRight" in song_join


def test_monthly_rollup_avoids_sort_merge_join(source, plan_of):
    rollup_df = monthly_rollup(
        source["play_history"], source["listener"], source["song"]
    )
    assert "SortMergeJoin" not in plan_of(rollup_df)
    assert collect_sorted_rows(
        rollup_df.where("grain = 'total'"), "play_count", "listener_count", "song_count"
    ) == [(40, 2, 2)]
