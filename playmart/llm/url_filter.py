"""Classify URLs with a curated list and association rules mined from labelled URLs, entirely in the JVM.

A URL's *host* is the text after its first ``://`` up to a ``/``, ``?`` or ``#``, with ASCII letters lower-cased.
Its *path* follows, up to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
"""

import math
import string
from collections.abc import Iterable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.frames import shuffle_partitions
from playmart.operators.relational import first_per_key, skew_join, spread, union_all
from playmart.scratch import ScratchScope, materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"

# FP-growth enumerates every subset of a frequent itemset. A conditional database that could yield a frequent itemset
# longer than this is split further first, so redundant branches can be pruned. This does not affect the rules.
_MINED_AT_ONCE = 8


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add or replace the ``host`` and ``path`` columns, parsed from ``url``."""
    host = F.translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    return urls.withColumns({"host": host, "path": _extract_url_part(2)})


def create_url_list(
    spark: SparkSession, entries: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(verdict, host, path)`` entries."""
    rows = F.array(*(F.struct(*map(F.lit, entry)) for entry in entries))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def match_url_list(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each distinct ``url`` that matches an entry, with the best matching ``rule`` and its ``verdict``.

    An entry (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest match wins, and block wins ties. Entries are joined on host suffixes, so the list can
    be arbitrarily large. A null path is treated as empty, and entries with a null verdict or host are ignored.
    """
    entries = entries.dropna(subset=["verdict", "host"]).selectExpr(
        "host AS domain",
        "coalesce(path, '') AS prefix",
        "concat(host, coalesce(path, '')) AS rule",
        "verdict",
    )
    max_depth = entries.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    parsed = with_host_and_path(urls.select("url")).withColumn(
        "labels", F.split("host", r"\.")
    )
    domains = f"transform(sequence(1, least(size(labels), {max_depth})), n -> array_join(slice(labels, -n, n), '.'))"
    matches = skew_join(
        parsed.selectExpr("url", "path", f"explode({domains}) AS domain"),
        entries,
        "domain",
    )
    matches = matches.where("url IS NOT NULL AND startswith(path, prefix)").select(
        "url", "rule", "verdict"
    )
    return first_per_key(
        matches, ["url"], [-F.length("rule"), F.col("verdict") != BLOCK, "rule"]
    )


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.95,
    min_count: int = 20,
) -> DataFrame:
    """Mine the combinations of URL tokens that predict "block" in ``labelled_urls`` (``url``, ``verdict``).

    A token is a lower-cased run of letters or digits, tagged with its URL component. Tokens that always co-occur,
    according to a 64-bit hash of their URLs, are *equivalent*. A rule's ``choices`` are groups of equivalent tokens,
    rarest first, and it matches a URL that contains a token from each group. Its ``support`` is the fraction of
    labelled URLs that match and are blocked, and its ``confidence`` is the fraction of matching URLs that are blocked.
    A rule must reach ``min_support``, ``min_count`` URLs and ``min_confidence``, and is pruned if a proper subset does.

    All tokens of every URL are considered, and rule length is unbounded. A token that is a rule by itself, or that
    occurs in every allowed URL, never appears in a longer rule. Duplicate rows count once, rows with a null are
    ignored, and empty input yields no rules.
    """
    with ScratchScope() as scope:
        distinct_urls = (
            labelled_urls.select(
                "url", (F.col("verdict") == BLOCK).cast("int").alias("blocked")
            )
            .dropna()
            .distinct()
        )
        examples = materialize(
            distinct_urls.withColumns({"seen": F.lit(1), "held": _tokenize_url()})
        )
        total_count, allowed_count = examples.selectExpr(
            "count(*)", "count_if(blocked = 0)"
        ).first()
        min_blocked_count = max(1, min_count, math.ceil(min_support * total_count))
        is_confident = F.col("blocked") / F.col("seen") >= min_confidence

        postings = examples.select(
            "url", "blocked", "seen", F.explode("held").alias("token")
        )
        frequent_tokens = materialize(_frequent_tokens(postings, min_blocked_count))
        extendable_tokens = frequent_tokens.where(~is_confident).where(
            f"seen - blocked < {allowed_count}"
        )
        itemsets = _to_singleton_itemsets(frequent_tokens).unionByName(
            _mine_frequent_itemsets(
                postings, extendable_tokens, min_blocked_count, is_confident
            )
        )

        metrics = (
            f"blocked / {max(1, total_count)} AS support",
            "blocked / seen AS confidence",
        )
        confident_rules = materialize(
            itemsets.where(is_confident).selectExpr("tokens", "rarest", *metrics)
        )
        redundant_rules = _match_rules(
            confident_rules.selectExpr("tokens AS held"), confident_rules
        ).where("size(tokens) < size(held)")
        minimal_rules = materialize(
            confident_rules.join(
                redundant_rules.selectExpr("held AS tokens"), "tokens", "left_anti"
            )
        )
        return scope.keep(_with_equivalent_tokens(minimal_rules, frequent_tokens))


def classify_urls(
    pages: DataFrame, list_matches: DataFrame, rules: DataFrame
) -> DataFrame:
    """Classify ``pages`` (``page_id``, ``url``) by ``match_url_list`` results, falling back to ``mine_block_rules``.

    The result has ``page_id``, ``host``, ``path``, the matching list ``rule``, the ``verdict``, and the best matching
    ``mined_rule`` with its ``confidence``. Ties are broken by higher support, then by token order. A URL with no
    match, including a null URL, is allowed. IDs are passed through, so they may be null or duplicated.
    URLs may have any length, and other columns are ignored.
    """
    page_urls = pages.select("page_id", "url")
    probes = page_urls.select("url", _tokenize_url().alias("held")).withColumn(
        "rarest", F.explode("held")
    )
    candidates = skew_join(
        probes, rules.withColumn("rarest", F.explode(F.col("choices")[0])), "rarest"
    )
    tokens = "array_sort(transform(choices, twins -> array_min(array_intersect(twins, held)))) AS tokens"
    matches = candidates.where("forall(choices, twins -> arrays_overlap(twins, held))")
    matches = matches.selectExpr("url", tokens, "support", "confidence")
    best_matches = first_per_key(
        matches, ["url"], [-F.col("confidence"), -F.col("support"), "tokens"]
    )
    joined = with_host_and_path(
        skew_join(
            page_urls, list_matches.join(best_matches, "url", "full"), "url", "left"
        )
    )
    verdict = f"coalesce(verdict, if(tokens IS NULL, '{ALLOW}', '{BLOCK}')) AS verdict"
    mined_rule = "array_join(tokens, ' ') AS mined_rule"
    return joined.selectExpr(
        "page_id", "host", "path", "rule", verdict, mined_rule, "confidence"
    )


def _extract_url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _URL_PARTS, group), F.lit(""))


def _tokenize_url() -> Column:
    def tokenize_part(tag: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(group)), F.lit(r"\p{L}+|\p{N}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{tag}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def _tallies() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("blocked", "seen")]


def _frequent_tokens(postings: DataFrame, least: int) -> DataFrame:
    """Count tokens in ``least`` or more blocked URLs. One ``token`` represents each equivalent group (``twins``)."""
    token_counts = postings.groupBy("token").agg(
        *_tallies(), F.expr("bit_xor(xxhash64(url, blocked)) AS urls")
    )
    token_groups = token_counts.where(F.col("blocked") >= least).groupBy(
        "blocked", "seen", "urls"
    )
    return token_groups.agg(
        F.expr("min(token) AS token"),
        F.expr("sort_array(collect_list(token)) AS twins"),
    ).drop("urls")


def _to_singleton_itemsets(tokens: DataFrame) -> DataFrame:
    return tokens.selectExpr(
        "array(token) AS tokens", "token AS rarest", "blocked", "seen"
    )


def _mine_frequent_itemsets(
    postings: DataFrame, tokens: DataFrame, least: int, is_confident: Column
) -> DataFrame:
    """Count frequent itemsets of two or more ``tokens``, each sorted rarest first, including all minimal confident ones.

    The conditional database of a *prefix* consists of the baskets that contain it, truncated to the tokens after it
    (``later``). Prefixes start as single tokens. Each database is mined with FP-growth, unless it has too many long
    baskets, in which case it is split on the next token.
    """
    items = skew_join(
        postings, tokens.selectExpr("token", "struct(seen, token) AS item"), "token"
    )
    baskets = items.groupBy("url", "blocked", "seen").agg(
        F.expr("sort_array(collect_list(item)) AS items")
    )
    baskets = materialize(baskets.where("size(items) > 1").drop("url")).withColumn(
        "held", F.col("items.token")
    )
    basket_counts = materialize(baskets.groupBy("held", "items").agg(*_tallies()))
    results = []
    prefixes = _to_singleton_itemsets(tokens)
    while True:
        blocked_baskets = _build_conditional_database(
            baskets.where("blocked = 1"), prefixes
        )
        long_basket_counts = (
            blocked_baskets.where(F.size("later") > _MINED_AT_ONCE)
            .groupBy("tokens", "rarest")
            .count()
        )
        prefixes_to_split = materialize(
            long_basket_counts.where(F.col("count") >= least)
        )
        candidates = materialize(
            _mined(
                blocked_baskets.join(prefixes_to_split, "tokens", "left_anti"), least
            )
        )
        results.append(
            materialize(
                _match_rules(basket_counts, candidates)
                .groupBy("tokens", "rarest")
                .agg(*_tallies())
            )
        )
        if prefixes_to_split.isEmpty():
            return union_all(results)
        low_confidence_itemsets = union_all(
            [_to_singleton_itemsets(tokens), *results]
        ).where(~is_confident)
        results.append(
            materialize(
                _extend_itemsets(
                    _build_conditional_database(
                        spread(basket_counts, "held"), prefixes_to_split
                    ),
                    low_confidence_itemsets,
                    least,
                )
            )
        )
        prefixes = results[-1].where(~is_confident)


def _build_conditional_database(baskets: DataFrame, prefixes: DataFrame) -> DataFrame:
    suffix = "slice(items, int(array_position(held, element_at(tokens, -1))) + 1, size(held)) AS later"
    return (
        _match_rules(baskets, prefixes.select("tokens", "rarest"))
        .selectExpr("*", suffix)
        .drop("items", "held")
    )


def _mined(blocked_baskets: DataFrame, least: int) -> DataFrame:
    """Extend each prefix with every frequent itemset of its conditional database.

    Items are tagged with their prefix, so a single FP-growth run mines all databases.
    """
    items = "transform(later, item -> struct(item.seen, item.token, tokens AS prefix)) AS items"
    itemsets = _frequent_itemsets(
        materialize(blocked_baskets.where("size(later) > 0").selectExpr(items)), least
    )
    return itemsets.selectExpr(
        "items[0].prefix || sort_array(items).token AS tokens",
        "items[0].prefix[0] AS rarest",
    )


def _extend_itemsets(
    conditional_database: DataFrame, low_confidence_itemsets: DataFrame, least: int
) -> DataFrame:
    """Count the frequent itemsets that extend a prefix by one token.

    An itemset is kept only if all its subsets are in ``low_confidence_itemsets`` and each of its tokens excludes an
    allowed URL that the others match. Any other token is redundant: removing it leaves the itemset and all its
    extensions at least as confident.
    """
    extensions = conditional_database.selectExpr("*", "explode(later.token) AS added")
    itemset_counts = extensions.groupBy(
        F.expr("tokens || array(added) AS tokens"), "rarest"
    ).agg(*_tallies())
    subsets = itemset_counts.where(F.col("blocked") >= least).selectExpr(
        "*",
        "explode(transform(tokens, token -> array_remove(tokens, token))) AS subset",
    )
    matched_subsets = subsets.join(
        low_confidence_itemsets.selectExpr(
            "tokens AS subset", "seen - blocked AS allowed"
        ),
        "subset",
    )
    selective_token_counts = (
        matched_subsets.where("seen - blocked < allowed")
        .groupBy(*itemset_counts.columns)
        .count()
    )
    return selective_token_counts.where("count = size(tokens)").drop("count")


def _with_equivalent_tokens(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Replace each rule's ``tokens`` with ``choices``: the equivalent tokens of each, in the same order."""
    rule_tokens = rules.select("*", F.posexplode("tokens").alias("place", "token"))
    choices = F.expr("sort_array(collect_list(struct(place, twins))).twins AS choices")
    expanded_rules = (
        skew_join(rule_tokens, frequent_tokens.select("token", "twins"), "token")
        .groupBy(*rules.columns)
        .agg(choices)
    )
    return expanded_rules.select("choices", "support", "confidence")


def _frequent_itemsets(baskets: DataFrame, least: int) -> DataFrame:
    """Return the sets of ``items`` that occur in ``least`` or more baskets."""
    if (count := baskets.count()) < least:
        return baskets.limit(0)
    fp_growth = FPGrowth(
        minSupport=(least - 0.5) / count,
        numPartitions=shuffle_partitions(baskets.sparkSession),
    )
    return fp_growth.fit(baskets).freqItemsets


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are all in its ``held`` column.

    The rules form an inverted index keyed only by each rule's rarest token. A row is therefore compared with
    a rule at most once, and common tokens have short posting lists.
    """
    probes = df.withColumn("rarest", F.explode("held"))
    return skew_join(probes, rules, "rarest").where(
        "size(array_except(tokens, held)) = 0"
    )
