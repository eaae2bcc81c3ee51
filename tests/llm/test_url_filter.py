"""All URLs in these tests are synthetic."""

import random
from itertools import combinations, product

import pytest

from playmart.llm import url_filter
from playmart.llm.queries import URL_LIST
from playmart.llm.url_filter import (
    classify_urls,
    match_url_list,
    mine_block_rules,
    create_url_list,
)
from tests.llm.corpus import make_random_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows


def make_labelled_urls_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "url string, verdict string", rows))


def judged(spark, rows, rules_df):
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, url string", rows)
    )
    return classify_urls(
        pages_df, match_url_list(pages_df, create_url_list(spark, URL_LIST)), rules_df
    )


def expand_rules(rules_df):
    """Expand each rule into (tokens, support, confidence) for every choice among its equivalent tokens."""
    return sorted(
        (sorted(tokens), *metrics)
        for token_groups, *metrics in rules_df.collect()
        for tokens in product(*token_groups)
    )


def test_longest_matching_list_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/es/x?q=/#f": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?next=/es/": ("example.org", "", None, "allow"),
        "x://com/de/\n://org/": ("com", "/de/\n://org/", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        f"http://{'a.' * 50_000}com/fr/": (
            f"{'a.' * 50_000}com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    empty_rules_df = mine_block_rules(make_labelled_urls_df(spark, []))
    verdicts = collect_sorted_rows(
        judged(spark, list(enumerate(cases)), empty_rules_df)
    )
    assert [row[1:5] for row in verdicts] == list(cases.values())
    assert collect_sorted_rows(judged(spark, [], empty_rules_df)) == []


def test_mined_rules_match_brute_force_minimal_rules(spark):
    rng = random.Random(3)
    words = ["bets", "cheap", "free", "news", "pills", "shop"]
    baskets = [set(rng.sample(words, rng.randint(1, 4))) for _ in range(400)]
    blocked = [
        {"free", "bets"} <= basket or "pills" in basket and rng.random() < 0.85
        for basket in baskets
    ]
    strong_rules = {}
    for rule in (rule for size in range(1, 5) for rule in combinations(words, size)):
        outcomes = [
            is_blocked
            for basket, is_blocked in zip(baskets, blocked)
            if basket >= set(rule)
        ]
        if sum(outcomes) >= 8 and sum(outcomes) / len(outcomes) >= 0.9:
            strong_rules[rule] = (sum(outcomes) / 400, sum(outcomes) / len(outcomes))
    minimal_rules = [
        rule
        for rule in strong_rules
        if not any(set(other) < set(rule) for other in strong_rules)
    ]

    urls = [f"x:///{'/'.join(basket)}#{index}" for index, basket in enumerate(baskets)]
    rows = [
        (url, "block" if is_blocked else "allow")
        for url, is_blocked in zip(urls, blocked)
    ]
    rules_df = mine_block_rules(
        make_labelled_urls_df(
            spark, [*rows, *rows[:50], (None, "block"), ("x:///free", None)]
        ),
        0.02,
        0.9,
        1,
    )
    expected = sorted(
        ([f"path:{word}" for word in rule], *strong_rules[rule])
        for rule in minimal_rules
    )
    assert len(expected) > 1 and expand_rules(rules_df) == expected


def test_rules_mined_from_long_urls_classify_unlisted_urls(spark):
    tracking_params = make_random_text(1, 60).replace(" ", "&")
    verdict_by_host = {
        "free-bets": "block",
        "free-books": "allow",
        "bets-explained": "allow",
    }
    rows = [
        (f"http://{host}.example/{n}?{tracking_params}", verdict)
        for host, verdict in verdict_by_host.items()
        for n in range(30)
    ]
    pages = [(1, "http://bets.free.net/")] * 2 + [
        (2, "http://free-bets.org/"),
        (None, "x://free"),
    ]
    verdicts_df = judged(
        spark, pages, mine_block_rules(make_labelled_urls_df(spark, rows))
    )
    assert collect_sorted_rows(
        verdicts_df, "page_id", "rule", "verdict", "mined_rule", "confidence"
    ) == [
        (None, None, "allow", None, None),
        *[(1, None, "block", "host:bets host:free", pytest.approx(1))] * 2,
        (2, "org/", "allow", "host:bets host:free", pytest.approx(1)),
    ]


def test_keeps_jointly_predictive_tokens_despite_higher_confidence_tokens(spark):
    tracking_params = make_random_text(1, 8).replace(" ", "&")
    rows = [
        (f"http://free-bets.example/{n}?{tracking_params}", "block") for n in range(30)
    ]
    for host in ("free-books", "bets-explained"):
        rows += [
            (f"http://{host}.example/{n}?{tracking_params if n < 10 else ''}", "allow")
            for n in range(30)
        ]
    verdicts_df = judged(
        spark,
        [(1, "http://bets.free.net/")],
        mine_block_rules(make_labelled_urls_df(spark, rows)),
    )
    assert collect_sorted_rows(verdicts_df, "verdict", "mined_rule", "confidence") == [
        ("block", "host:bets host:free", 1)
    ]


def test_rules_from_urls_with_many_frequent_tokens_match_brute_force(
    spark, monkeypatch
):
    def spy_frequent_itemsets(
        baskets, min_count, original_fn=url_filter._frequent_itemsets
    ):
        itemset_counts.append((itemsets := original_fn(baskets, min_count)).count())
        return itemsets

    monkeypatch.setattr(url_filter, "_frequent_itemsets", spy_frequent_itemsets)
    rng, itemset_counts = random.Random(5), []
    baskets = [set(rng.sample("abcdefghijkl", rng.randint(2, 11))) for _ in range(300)]
    baskets = [
        basket | set("xy" if "a" in basket else "") | set("z" if "b" in basket else "")
        for basket in baskets
    ]
    blocked = [
        set("ab") <= basket or set("cdef") <= basket or rng.random() < 0.2
        for basket in baskets
    ]
    minimal_rules = {}
    for rule in (
        rule
        for size in range(1, 16)
        for rule in map(frozenset, combinations("abcdefghijklxyz", size))
    ):
        outcomes = [
            is_blocked for basket, is_blocked in zip(baskets, blocked) if basket >= rule
        ]
        if (
            sum(outcomes) >= 20
            and sum(outcomes) / len(outcomes) >= 0.95
            and not any(other < rule for other in minimal_rules)
        ):
            minimal_rules[rule] = (sum(outcomes) / 300, sum(outcomes) / len(outcomes))

    urls = [f"x:///{'/'.join(basket)}#{index}" for index, basket in enumerate(baskets)]
    rows = [
        (url, "block" if is_blocked else "allow")
        for url, is_blocked in zip(urls, blocked)
    ]
    expected = sorted(
        ([f"path:{word}" for word in sorted(rule)], *metrics)
        for rule, metrics in minimal_rules.items()
    )
    assert max(map(len, minimal_rules)) > 3 and frozenset("yz") in minimal_rules
    assert (
        expand_rules(mine_block_rules(make_labelled_urls_df(spark, rows))) == expected
    )
    # FP-growth finds frequent itemsets both before and after splitting the databases that contain long baskets.
    assert len(itemset_counts) > 1 and all(itemset_counts[:2])


def test_mines_rule_with_long_antecedent(spark):
    words = "abcdefghi"
    rows = [(f"x:///{'/'.join(words)}#{n}", "block") for n in range(20)]
    rows += [
        (f"x:///{'/'.join(words.replace(word, ''))}#{n}", "allow")
        for word in words
        for n in range(2)
    ]
    rules_df = mine_block_rules(make_labelled_urls_df(spark, rows))
    assert expand_rules(rules_df) == [([f"path:{word}" for word in words], 20 / 38, 1)]


def test_groups_equivalent_tokens_into_single_rule(spark):
    groups = [make_random_text(seed, 30).replace(" ", "/") for seed in range(3)]
    rows = [(f"x:///{'/'.join(groups)}#{n}", "block") for n in range(20)]
    rows += [
        (f"x:///{'/'.join(pair)}#{n}", "allow")
        for pair in combinations(groups, 2)
        for n in range(5)
    ]
    ((token_groups, _, _),) = collect_sorted_rows(
        rules_df := mine_block_rules(make_labelled_urls_df(spark, rows))
    )
    assert list(map(len, token_groups)) == [30] * 3
    last_tokens = [group.rpartition("/")[2] for group in groups]
    pages = [
        (1, f"x:///{'/'.join(last_tokens)}"),
        (2, f"x:///{'/'.join(last_tokens[1:])}"),
    ]
    assert collect_sorted_rows(
        judged(spark, pages, rules_df), "page_id", "verdict"
    ) == [(1, "block"), (2, "allow")]
