"""Load play events directly into the fact table and retry quarantined events."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.ingest.play_feed import FEED_QUARANTINE, validate_events
from playmart.operators.skipping import collect_day_keys
from playmart.scratch import ScratchScope, materialize
from playmart.sources.model import PLAY_KEY_COLUMNS
from playmart.sources.store import Transaction, TableStore
from playmart.warehouse.calendar import is_loadable
from playmart.warehouse.lookups import (
    prune_dimensions,
    get_key_map,
    play_facts,
    find_unloaded_plays,
)
from playmart.warehouse.schema import FACT_PLAY_HISTORY


def load_events(
    warehouse: Transaction,
    feed: DataFrame,
    write_quarantine: Callable[[str, DataFrame], None],
) -> DataFrame:
    """Append the feed's new, valid plays to the fact table and pass rejected events to ``write_quarantine``.

    Returns:
        The events with their ``verdict``: 'missing', 'orphan', 'out_of_range' or 'loaded'.
    """
    pruned_dims = prune_dimensions(warehouse, feed)
    listeners = get_key_map(pruned_dims, "listener", "is_current").where("is_current")
    validated_events = validate_events(
        feed, listeners, get_key_map(pruned_dims, "song")
    )
    verdict = F.coalesce(
        "verdict", F.when(is_loadable("play_date"), "loaded").otherwise("out_of_range")
    )
    events = materialize(validated_events.withColumn("verdict", verdict))

    def append_plays() -> None:
        valid_events = events.where("verdict = 'loaded'")
        existing = warehouse.read_days(
            FACT_PLAY_HISTORY.name, collect_day_keys(valid_events, "play_date")
        )
        plays = find_unloaded_plays(
            pruned_dims, valid_events.select(*PLAY_KEY_COLUMNS).distinct(), existing
        )
        warehouse.append(
            FACT_PLAY_HISTORY.name, play_facts(pruned_dims, plays, datetime.now())
        )

    rejected_events = events.where("verdict != 'loaded'")
    run_concurrently(
        warehouse.spark,
        append_plays,
        lambda: write_quarantine(FEED_QUARANTINE.name, rejected_events),
    )
    return events


def retry_fact_quarantine(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the quarantined events whose listener and song now exist. The rest remain quarantined.

    Returns:
        Event counts by ``received_date`` and ``verdict``.
    """
    with ScratchScope() as scope, TableStore(spark, warehouse).change() as txn:
        txn.ensure(FEED_QUARANTINE, FACT_PLAY_HISTORY)
        events = load_events(
            txn, txn[FEED_QUARANTINE.name].drop("verdict"), txn.replace
        )
        grouped_events = events.groupBy(
            F.expr("date(received_at) AS received_date"), "verdict"
        )
        return scope.keep(grouped_events.agg(F.expr("count(*) AS row_count")))
