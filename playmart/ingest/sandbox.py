"""Derive deterministic test and demo data from the real tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.random import DEFAULT_SEED, hash_to_letters, seeded_hash
from playmart.operators.sampling import assign_random_member, sample_per_group
from playmart.sources.model import PLAY_KEY_COLUMNS

# A pseudonym is this prefix plus six letters; its email address is the first five letters plus this domain.
PSEUDONYM_PREFIX = "LI"
PSEUDONYM_LETTERS = 6
MAILBOX_LETTERS = 5
EMAIL_DOMAIN = "@mail.example"


def pseudonymize_listeners(listener: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Replace names and emails with pseudonyms derived from the listener id. Nulls are preserved."""
    hashed = listener.withColumn("draw", seeded_hash(seed, "listener_id"))
    encoded = hashed.withColumn("letters", hash_to_letters("draw", PSEUDONYM_LETTERS))
    name = F.concat(F.lit(PSEUDONYM_PREFIX), "letters")
    email = F.concat(F.left("letters", F.lit(MAILBOX_LETTERS)), F.lit(EMAIL_DOMAIN))
    return encoded.select(
        "listener_id",
        F.when(F.isnotnull("listener_name"), name).alias("listener_name"),
        F.when(F.isnotnull("email"), email).alias("email"),
        "created_date",
    )


def sample_plays(
    play_history: DataFrame, one_in: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample 1 / ``one_in`` of the plays, stratified by song. Each song's sample size is rounded half up."""
    sample_size = F.expr(f"(2 * group_size + {one_in}) div {2 * one_in}")
    return sample_per_group(
        play_history, PLAY_KEY_COLUMNS, "song_id", sample_size, seed
    )


def assign_random_song(
    listener: DataFrame, song: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each listener one song, sampled uniformly from the full catalog."""
    catalog = song.select("song_id", "song_name")
    assigned = assign_random_member(
        listener.select("listener_id"),
        "listener_id",
        catalog,
        "song_id",
        "song_no",
        seed,
    )
    return assigned.select("listener_id", "song_no", "song_id", "song_name")
