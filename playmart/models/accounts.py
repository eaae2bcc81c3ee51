"""Entity resolution for listener accounts.

Both jobs assign *match keys* to accounts, and all accounts that share a key belong to the same group. Linking
each to the key's lowest account id therefore preserves the groups, and even a hot key costs one edge per account.
Listening history cannot be reduced to a match key, so it is compared pairwise for every candidate pair.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.concurrency import map_concurrently, run_concurrently
from playmart.functions.text import (
    normalize_email,
    normalize_name,
    sort_words,
    deletion_variants,
)
from playmart.operators.graph import connected_components
from playmart.operators.relational import flag_matches, skew_join, spread, union_all
from playmart.operators.salting import explode_salts, assign_salt
from playmart.scratch import ScratchScope, materialize
from playmart.warehouse.schema import UNKNOWN

DOUBT = 0.05
"""A match is accepted if the expected number of chance matches in the whole table is below this threshold."""

# Probability that another person with the same name derives the same mailbox from it.
_SAME_SPELLING = 0.02
# Minimum rarity-weighted fraction of the smaller account's songs that two accounts must share to match.
_SHARED_LISTENING = 0.3
# Candidate generation skips an account's most popular songs while they weigh less than this fraction of the match threshold.
_UNPROBED = 0.5
# Upper bound on the rounding error in a song's weight.
_ROUNDING = 1e-6
_LOOKALIKES_PER_SALT = 256
_PARTS = ("name", "mailbox")


def find_linked_accounts(listener: DataFrame, listener_edits: DataFrame) -> DataFrame:
    """Group accounts that are transitively connected by a shared current or historical email.

    Returns every account with ``group_id``, the lowest id in its group, and ``group_size``.
    """
    with ScratchScope() as scope:
        emails = _all_profiles(listener, listener_edits).select(
            "listener_id", normalize_email("email").alias("key")
        )
        emails = materialize(emails.distinct())
        return scope.keep(
            _with_groups(
                emails.select("listener_id").distinct(), _filter_shared_keys(emails)
            )
        )


def find_duplicate_accounts(
    listener: DataFrame,
    listener_edits: DataFrame,
    play_history: DataFrame,
    max_false_matches: float = DOUBT,
    typo_length: int = 6,
    min_placeholder_names: int = 5,
) -> DataFrame:
    """Return probable duplicate accounts, matching on current and historical profiles.

    Name comparison ignores case, accents and word order. A mailbox is the part of an email before the @,
    without punctuation and +tags. *Similar* allows one typo in a string of at least ``typo_length`` characters;
    in shorter strings, a different letter means a different name. An address is treated as a placeholder and ignored
    if at least ``min_placeholder_names`` of its accounts have unrelated names and outnumber those with any one name.
    ``matched_by`` lists the rules that an account matched:

    * ``same_email``: the same mailbox at the same domain.
    * ``similar_name``: the same mailbox and a similar name.
    * ``similar_mailbox``: the same name and a similar mailbox.
    * ``same_habits``: a similar name or mailbox, and high song overlap across the full play history.

    The last three are weighted by how rare the matched values are among *other* accounts (see ``DOUBT``), so a
    person may have any number of accounts. Matches are transitive. ``person_id`` is the lowest id among a person's
    ``account_count`` accounts.
    """
    with ScratchScope() as scope:
        profiles, listener_songs = run_concurrently(
            listener.sparkSession,
            lambda: _normalize_profiles(
                _all_profiles(listener, listener_edits),
                typo_length,
                min_placeholder_names,
            ),
            lambda: materialize(
                play_history.select("listener_id", "song_id").distinct()
            ),
        )
        num_accounts = max(1, profiles.select("listener_id").distinct().count())
        spellings = _linking_variants(profiles, typo_length)
        names, mailboxes = map_concurrently(
            listener.sparkSession,
            partial(_expand_variants, profiles, spellings),
            _PARTS,
        )
        rules = {
            "same_email": lambda: _filter_shared_keys(
                profiles.selectExpr("listener_id", "address AS key")
            ),
            "similar_name": lambda: _link_by_rare_profile(
                names, names, profiles, num_accounts, max_false_matches
            ),
            "similar_mailbox": lambda: _link_by_rare_profile(
                mailboxes, profiles, mailboxes, num_accounts, max_false_matches
            ),
            "same_habits": lambda: _link_by_shared_songs(
                _circles(names, mailboxes),
                listener_songs,
                num_accounts,
                max_false_matches,
            ),
        }
        rule_results = zip(
            rules, run_concurrently(listener.sparkSession, *rules.values())
        )
        links = (
            df.selectExpr("listener_id", "first_id", f"'{rule}' AS rule")
            for rule, df in rule_results
        )
        matches = materialize(union_all(links))
        members = matches.selectExpr(
            "explode(array(listener_id, first_id)) AS listener_id", "rule"
        )
        matched_by = F.expr(
            "array_join(sort_array(collect_set(rule)), ', ') AS matched_by"
        )
        duplicates = _with_groups(
            members.groupBy("listener_id").agg(matched_by), matches
        )
        return scope.keep(
            duplicates.selectExpr(
                "listener_id",
                "group_id AS person_id",
                "group_size AS account_count",
                "matched_by",
            )
        )


def filter_trial_duplicates(
    duplicates: DataFrame, trial_listener: DataFrame
) -> DataFrame:
    """Filter ``find_duplicate_accounts`` output to people who opened a trial, and add ``is_trial`` and ``trial_count``."""
    flagged = flag_matches(duplicates, trial_listener, ["listener_id"], "is_trial")
    trial_counts = (
        flagged.where("is_trial")
        .groupBy("person_id")
        .agg(F.expr("count(*) AS trial_count"))
    )
    return skew_join(flagged, trial_counts, "person_id")


def _all_profiles(listener: DataFrame, listener_edits: DataFrame) -> DataFrame:
    columns = ("listener_id", "listener_name", "email")
    return listener.select(*columns).union(listener_edits.select(*columns))


def _filter_shared_keys(keys: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` is shared by multiple accounts, and add their lowest id as ``first_id``."""
    id_ranges = keys.groupBy("key").agg(
        F.expr("min(listener_id) AS first_id"), F.expr("max(listener_id) AS last_id")
    )
    return skew_join(
        keys, materialize(id_ranges.where("first_id < last_id").drop("last_id")), "key"
    )


def _with_groups(accounts: DataFrame, links: DataFrame) -> DataFrame:
    roots = connected_components(links, "listener_id", "first_id").selectExpr(
        "node AS listener_id", "root AS group_id"
    )
    grouped = accounts.join(roots, "listener_id", "left").withColumn(
        "group_id", F.coalesce("group_id", "listener_id")
    )
    sizes = roots.groupBy("group_id").agg(F.expr("count(*) + 1 AS group_size"))
    return skew_join(grouped, sizes, "group_id", "left").fillna({"group_size": 1})


def _holders(df: DataFrame, name: str, *key: str) -> DataFrame:
    return (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.count_distinct("listener_id").alias(name))
    )


def _normalize_profiles(
    raw_profiles: DataFrame, typo_length: int, min_placeholder_names: int
) -> DataFrame:
    """Normalize profiles to ``name``, ``mailbox`` and ``address``. The last two are null for placeholder addresses."""
    email = normalize_email("email")
    mailbox = F.nullif(F.regexp_replace(email, r"[+@].*|[\s._-]", ""), F.lit(""))
    profiles = raw_profiles.select(
        "listener_id",
        F.nullif(normalize_name("listener_name"), F.lit(UNKNOWN.lower())).alias("name"),
        F.when(
            email.contains("@"),
            F.concat(mailbox, F.lit("@"), F.substring_index(email, "@", -1)),
        ).alias("address"),
    )
    profiles = materialize(spread(profiles, *profiles.columns).distinct())
    common_addresses = _holders(profiles, "holders", "address").where(
        f"holders >= {min_placeholder_names}"
    )
    spellings = _with_typos(
        materialize(skew_join(profiles, common_addresses, "address", "left_semi")),
        "name",
        typo_length,
    )
    name_counts = skew_join(
        spellings,
        _holders(spellings, "kin", "address", "name"),
        ["address", "name"],
        "left",
    )
    max_name_counts = name_counts.groupBy("address", "listener_id").agg(
        F.expr("coalesce(max(kin), 1) AS kin")
    )
    is_placeholder = F.expr(
        f"count_if(kin = 1) >= greatest({min_placeholder_names}, max(kin) + 1) AS is_filler"
    )
    flagged = skew_join(
        profiles,
        max_name_counts.groupBy("address").agg(is_placeholder),
        "address",
        "left",
    )
    cleaned = flagged.selectExpr(
        "listener_id", "name", "if(is_filler, NULL, address) AS address"
    )
    return materialize(
        spread(cleaned, *cleaned.columns).withColumn(
            "mailbox", F.substring_index("address", "@", 1)
        )
    )


def _with_typos(profiles: DataFrame, value: str, typo_length: int) -> DataFrame:
    variants = F.when(
        F.length(value) >= typo_length, deletion_variants(value)
    ).otherwise(F.array(value))
    # A typo at the start of a word can change the word order, so re-sort each variant.
    return profiles.withColumn(value, F.explode(variants)).withColumn(
        value, sort_words(value)
    )


def _linking_variants(profiles: DataFrame, typo_length: int) -> DataFrame:
    """Return each variant (``spelling``) of a name or mailbox (``text``) that could link two accounts.

    Few variants are shared by multiple texts, and a single shuffle of hashes finds them. A text's other variants all
    map to the same accounts, so one representative is kept, unless two accounts share a full profile with that text.
    """
    id_range_aggs = (
        F.expr("min(listener_id) AS first_id"),
        F.expr("max(listener_id) AS last_id"),
    )
    profile_texts = (
        profiles.groupBy(*_PARTS)
        .agg(*id_range_aggs)
        .withColumn("text", F.explode(F.array(*_PARTS)))
    )
    texts = (
        profile_texts.dropna(subset="text")
        .groupBy("text")
        .agg(
            F.expr("min(first_id) < max(last_id) AS is_common"),
            F.expr(
                "any(first_id < last_id AND name IS NOT NULL AND mailbox IS NOT NULL) AS in_common_profile"
            ),
        )
    )
    texts = materialize(texts).withColumns(
        {"spelling": F.col("text"), "text_hash": F.xxhash64("text")}
    )
    hashes = _with_typos(spread(texts, "text_hash"), "spelling", typo_length)
    hashes = spread(
        hashes.selectExpr("text_hash", "xxhash64(spelling) AS hash"), "hash"
    )
    # A variant's source texts are one character longer than it, so the alphabet size bounds each window partition.
    is_shared = "min(text_hash) OVER (PARTITION BY hash) < max(text_hash) OVER (PARTITION BY hash) AS is_shared"
    shared = hashes.selectExpr("*", is_shared).where("is_shared").groupBy("text_hash")
    candidates = texts.join(
        shared.agg(F.expr("collect_set(hash) AS shared")), "text_hash", "left"
    )
    spellings = _with_typos(
        spread(candidates.where("is_common OR shared IS NOT NULL"), "text"),
        "spelling",
        typo_length,
    )
    keep_separate = "in_common_profile OR array_contains(shared, xxhash64(spelling))"
    groups = spellings.where(f"is_common OR {keep_separate}").groupBy(
        "text", F.expr(f"if({keep_separate}, spelling, NULL)")
    )
    representatives = groups.agg(F.expr("min(spelling) AS spelling"))
    return materialize(representatives.select("text", "spelling"))


def _expand_variants(
    profiles: DataFrame, spellings: DataFrame, value: str
) -> DataFrame:
    """Expand each profile to one row per variant of its name or mailbox in ``spellings``."""
    expanded = skew_join(profiles, spellings.withColumnRenamed("text", value), value)
    return materialize(
        expanded.withColumn(value, F.col("spelling")).select("listener_id", *_PARTS)
    )


def _link_by_rare_profile(
    profiles: DataFrame,
    names: DataFrame,
    mailboxes: DataFrame,
    num_accounts: int,
    max_false_matches: float,
) -> DataFrame:
    """Link accounts with the same name and mailbox, unless someone else with that name could plausibly share the mailbox.

    Name frequencies are counted in ``names``, and mailbox frequencies in ``mailboxes``.
    """
    grouped = profiles.dropna(subset=["name", "mailbox"]).groupBy("name", "mailbox")
    profile_counts = grouped.agg(
        F.expr("count(DISTINCT listener_id) AS own"),
        F.expr("min(listener_id) AS first_id"),
    )
    candidates = profile_counts.where("own > 1")
    for value, source_df in zip(_PARTS, (names, mailboxes), strict=True):
        candidates = skew_join(
            candidates, _holders(source_df, f"{value}_holders", value), value
        )
    same_spelling_prob = f"if(exists(split(name, ' '), word -> contains(mailbox, word)), {_SAME_SPELLING}, 0)"
    expected_false_matches = f"(name_holders - own) * greatest((mailbox_holders - own) / {num_accounts}, {same_spelling_prob})"
    return skew_join(
        profiles,
        materialize(
            candidates.where(f"{expected_false_matches} < {max_false_matches}")
        ),
        ["name", "mailbox"],
    )


def _circles(names: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """Return each account's blocks (``circle``): groups of ``lookalikes`` accounts that share a spelling variant.

    Variants with the same set of accounts are merged into one block, to avoid processing an account's songs once
    per character of its name.
    """
    spellings = names.selectExpr("listener_id", "name AS key").union(
        mailboxes.select("listener_id", "mailbox")
    )
    spellings = spellings.dropna().distinct()
    aggs = (
        F.expr("bit_xor(xxhash64(listener_id)) AS circle"),
        F.expr("count(*) AS lookalikes"),
    )
    blocks = skew_join(
        spellings, spellings.groupBy("key").agg(*aggs).where("lookalikes > 1"), "key"
    )
    return materialize(blocks.drop("key").distinct())


def _link_by_shared_songs(
    blocks: DataFrame,
    listener_songs: DataFrame,
    num_accounts: int,
    max_false_matches: float,
) -> DataFrame:
    """Link accounts in a block that share more rare songs than chance explains. Scans only the smaller account's songs."""
    sizes = materialize(
        listener_songs.groupBy("listener_id").agg(F.expr("count(*) AS songs"))
    )
    audiences = listener_songs.groupBy("song_id").agg(F.expr("count(*) AS audience"))
    mean_size = sizes.selectExpr("coalesce(avg(songs), 1)").first()[0]
    members = sizes.join(blocks, "listener_id", "left_semi")
    plays = materialize(
        skew_join(
            skew_join(listener_songs, members, "listener_id"), audiences, "song_id"
        )
    )
    # Probability that an unrelated listener with as many ``songs`` as the larger account has played the song.
    play_prob = f"least(1, greatest(audience - 1, 1) / {num_accounts} * greatest(1, songs / {mean_size}))"
    surprisal = f"-ln({play_prob})"
    needed = f"ln(lookalikes - 1) - {math.log(max_false_matches)}"

    prefixes = materialize(_with_prefix_filter(blocks, plays, surprisal, needed))
    pairs = _within_reach(
        _candidate_pairs(prefixes, plays, surprisal), prefixes, mean_size, needed
    )
    songs = skew_join(
        pairs,
        plays.selectExpr("listener_id AS smaller", "song_id", "audience"),
        "smaller",
    )
    larger_account_songs = plays.selectExpr("listener_id AS larger", "song_id")
    songs = flag_matches(
        songs, larger_account_songs, ["larger", "song_id"], "is_shared"
    )
    weighted = songs.withColumn(
        "surprise", F.expr(f"CAST({surprisal} AS decimal(8, 6))")
    )
    totals = weighted.groupBy("smaller", "larger", "lookalikes").agg(
        F.expr("sum(surprise) AS possible"),
        F.expr("sum(if(is_shared, surprise, 0)) AS shared"),
    )
    matches = totals.where(
        f"shared >= {_SHARED_LISTENING} * possible AND shared > {needed}"
    )
    return matches.selectExpr(
        "greatest(smaller, larger) AS listener_id", "least(smaller, larger) AS first_id"
    )


def _with_prefix_filter(
    blocks: DataFrame, plays: DataFrame, surprisal: str, needed: str
) -> DataFrame:
    """Add ``max_audience``: a larger account in the block can match only by sharing songs at least that rare.

    These songs form the account's *prefix*, with count ``probes`` and weight ``probed``. The remaining songs, with
    weight ``unprobed``, fall well short of ``_SHARED_LISTENING`` or of the ``needed`` weight. Weights assume a
    candidate of equal size. A larger candidate reduces every weight by the same amount, floored at zero, which lowers
    both the remaining songs' sum and their share. There is no prefix if the account's total weight is too low to match.
    """
    levels = plays.repartition("listener_id").groupBy(
        "listener_id", "songs", "audience"
    )
    levels = levels.agg(
        F.expr(f"sum({surprisal}) AS weight"), F.expr("count(*) AS probes")
    ).selectExpr(
        "*",
        "sum(weight) OVER (PARTITION BY listener_id ORDER BY audience DESC) AS remaining",
        "sum(weight) OVER (PARTITION BY listener_id) AS total",
    )
    levels = levels.where(f"remaining >= {_UNPROBED * _SHARED_LISTENING} * total")
    prefix_levels = skew_join(blocks, levels, "listener_id").where(
        f"remaining > {_UNPROBED} * ({needed})"
    )
    prefixes = (
        prefix_levels.where(f"total + songs * {_ROUNDING} > {needed}")
        .groupBy("listener_id", "circle")
        .agg(
            F.expr("max(audience) AS max_audience"),
            F.expr("sum(probes) AS probes"),
            F.expr("sum(weight) AS probed"),
            F.expr("min(remaining - weight) AS unprobed"),
        )
    )
    return blocks.join(prefixes, ["listener_id", "circle"], "left")


def _shared_song_plays(prefixes: DataFrame, plays: DataFrame) -> DataFrame:
    """Return each block's plays of songs that multiple members (``crowd``) played and at least one has in its prefix.

    The number of blocks per account grows with the table, so songs are shuffled to each block as an array rather than
    row by row, and songs that no other member played are dropped early. Large blocks are salted by song.
    """
    song_lists = plays.repartition("listener_id").groupBy("listener_id")
    song_lists = song_lists.agg(
        F.expr("collect_list(struct(song_id, audience)) AS heard"),
        F.expr("max(songs) AS songs"),
    )
    salt_expr = f"pmod(hash(song.song_id), lookalikes div {_LOOKALIKES_PER_SALT} + 1)"
    salted = (
        song_lists.join(prefixes, "listener_id")
        .withColumn(
            "share",
            F.expr(f"explode(array_distinct(transform(heard, song -> {salt_expr})))"),
        )
        .withColumn("heard", F.expr(f"filter(heard, song -> {salt_expr} = share)"))
    )
    member_cols = ["circle", "share", "listener_id", "songs", "max_audience"]
    salted = spread(
        salted.select(*member_cols, "heard.song_id", "heard.audience"),
        "circle",
        "share",
    )
    song_window = Window.partitionBy("circle", "share", "song_id")
    songs = salted.select(
        *member_cols, F.inline(F.arrays_zip("song_id", "audience"))
    ).withColumns(
        {
            "crowd": F.count("*").over(song_window),
            "is_probed": F.expr("max(audience <= max_audience)").over(song_window),
        }
    )
    return songs.where("crowd > 1 AND is_probed").drop("share", "is_probed")


def _candidate_pairs(
    prefixes: DataFrame, plays: DataFrame, surprisal: str
) -> DataFrame:
    """Pair each ``smaller`` account with every ``larger`` account in its block that played a song in its prefix.

    ``found`` is the weight of the shared prefix songs. ``own_songs`` and ``songs`` are the two accounts' song counts.
    """
    key = ["circle", "song_id"]
    songs = materialize(_shared_song_plays(prefixes, plays))
    account = F.struct("songs", "listener_id")
    probes = songs.where("audience <= max_audience")
    probes = probes.select(
        *key,
        "audience",
        account.alias("own"),
        explode_salts("crowd", _LOOKALIKES_PER_SALT),
    )
    candidates = songs.select(
        *key,
        account.alias("other"),
        assign_salt("crowd", "listener_id", _LOOKALIKES_PER_SALT),
    )
    joined = (
        spread(probes, *key, "salt")
        .join(spread(candidates, *key, "salt"), [*key, "salt"])
        .where("own < other")
    )
    pair_cols = (
        "own.listener_id AS smaller",
        "own.songs AS own_songs",
        "other.listener_id AS larger",
        "other.songs",
    )
    pairs = joined.selectExpr("circle", "audience", *pair_cols).groupBy(
        "circle", "smaller", "own_songs", "larger", "songs"
    )
    return pairs.agg(F.expr(f"sum({surprisal}) AS found"))


def _within_reach(
    pairs: DataFrame, prefixes: DataFrame, mean_size: float, needed: str
) -> DataFrame:
    """Prune pairs that could not match even if they shared every song outside the prefix.

    ``lookalikes`` is the size of the smallest block in which a remaining pair could match.
    """
    bounded = skew_join(
        pairs,
        prefixes.withColumnRenamed("listener_id", "smaller"),
        ["smaller", "circle"],
    )
    discount = f"ln(greatest(songs, {mean_size}) / greatest(own_songs, {mean_size}))"
    max_shared = f"found + unprobed + own_songs * {_ROUNDING}"
    min_total = f"probed - probes * {discount} + unprobed"
    feasible = bounded.where(
        f"{max_shared} > {needed} AND {max_shared} >= {_SHARED_LISTENING} * ({min_total})"
    )
    return feasible.groupBy("smaller", "larger", "songs").agg(
        F.expr("min(lookalikes) AS lookalikes")
    )
