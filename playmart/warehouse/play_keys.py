"""Sequential surrogate keys for plays, for consumers that need a single-column key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.ordering import highest, number_rows
from playmart.operators.relational import anti_join_stored
from playmart.scratch import ScratchScope
from playmart.sources.model import PLAY_KEY_COLUMNS, PLAY_HISTORY
from playmart.sources.store import TableStore
from playmart.sources.table import Table

PLAY_KEYS = Table(
    "play_keys", {**PLAY_HISTORY.columns, "play_key": "bigint", "load_no": "int"}
)


def assign_play_keys(spark: SparkSession, plays: DataFrame, root: str) -> DataFrame:
    """Assign and store the next available surrogate keys for the distinct ``plays`` that have no key yet.

    Within a load, keys are assigned in date, listener and song order. Existing keys never change, even when a later
    load contains late-arriving plays.

    Returns:
        All stored plays with their keys.
    """
    with ScratchScope(), TableStore(spark, root).change() as txn:
        txn.ensure(PLAY_KEYS)
        existing_keys = txn[PLAY_KEYS.name]
        load_no = txn.marks[PLAY_KEYS.name] = txn.marks.get(PLAY_KEYS.name, 0) + 1
        sort_columns = ["play_date", "listener_id", "song_id"]
        new_keys = number_rows(
            anti_join_stored(plays, existing_keys, PLAY_KEY_COLUMNS),
            sort_columns,
            "play_key",
            highest(existing_keys, "play_key"),
        )
        txn.append(PLAY_KEYS.name, new_keys.withColumn("load_no", F.lit(load_no)))
    return txn[PLAY_KEYS.name]
