"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random

from playmart.llm.decontamination import find_leaks, drop_contaminated
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} along the river to visit {b} and then walks another {y} {unit} to reach the market."
    " How far did {again} walk in total that morning?"
)
ORIGINAL_VALUES = {
    "a": "Mira",
    "b": "Tom",
    "again": "Mira",
    "x": 3,
    "y": 4,
    "unit": "miles",
}
PERTURBED_VALUES = {
    "a": "Ozan",
    "b": "Lea",
    "again": "Ozan",
    "x": "1,250.5",
    "y": "twelve",
    "unit": "km",
}


def benchmark(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id bigint, text string", rows))


def among_prose(passage, words=30):
    return f"{make_random_text(1, words)} {passage} {make_random_text(2, 30)}"


def test_flags_only_copies_and_consistent_variants(spark):
    question = QUESTION_TEMPLATE.format(**ORIGINAL_VALUES)
    texts = {
        1: among_prose(question, words=200_000),
        2: question.upper().replace(" ", " ,\n"),
        3: among_prose(QUESTION_TEMPLATE.format(**PERTURBED_VALUES)),
        4: among_prose(
            QUESTION_TEMPLATE.format(**ORIGINAL_VALUES | {"x": 70, "y": 80}).lower()
        ),
        5: among_prose(QUESTION_TEMPLATE.format(**PERTURBED_VALUES | {"again": "Lea"})),
        6: among_prose(QUESTION_TEMPLATE.format(**PERTURBED_VALUES | {"b": "Ozan"})),
        7: among_prose(" ".join(question.split()[:13])),
        8: among_prose(" ".join(question.split()[:12])),
        9: " ".join(question.split()[:7]),
        10: " ".join(question.split()[7:14]),
        **dict(enumerate(EDGE_CASE_TEXTS, start=20)),
    }
    items = benchmark(spark, [(7, question), (8, make_random_text(9, 40))])
    assert collect_sorted_rows(
        find_leaks(documents(spark, texts.items()).coalesce(1), items)
    ) == [
        (1, 7, 29, 1.0, False),
        (2, 7, 29, 1.0, False),
        (3, 7, 29, 1.0, True),
        (4, 7, 29, 1.0, True),
        (7, 7, 13, 13 / 29, False),
    ]


def test_flags_variants_of_short_question_with_many_slots(spark):
    items = benchmark(
        spark, [(1, "Tom ran 5 miles in 30 minutes. How fast did Tom run?")]
    )
    texts = {
        1: among_prose("Ann ran 8 km in 45 minutes. How fast did Ann run?"),
        2: among_prose("Ann ran 8 km in 45 minutes. How fast did Lea run?"),
        3: among_prose("Ann ran 8 km in 45 minutes. How nice for Ann!"),
    }
    assert collect_sorted_rows(find_leaks(documents(spark, texts.items()), items)) == [
        (1, 1, 12, 1.0, True)
    ]


def test_number_sequence_does_not_match_alone_or_mask_preceding_match(spark):
    question = "{} wants to know the median of all the values in this list:"
    sequences = ([*range(20), 19], [*range(0, 40, 2), 38], range(50, 71))
    numbers, doubled, unrelated = (
        " ".join(map(str, sequence)) for sequence in sequences
    )
    items = benchmark(spark, [(1, f"{question.format('Tom')} {numbers}")])
    texts = {
        1: f"{question.format('Ann')} {doubled}",
        2: f"{question.format('Ann')} {unrelated}",
        3: doubled,
    }
    assert collect_sorted_rows(
        find_leaks(documents(spark, texts.items()), items), "doc_id", "matched_terms"
    ) == [(1, 34), (2, 17)]


def test_handles_short_numeric_null_and_duplicate_rows(spark):
    short_item = "name the largest desert planet"
    numeric_item = "continue 2 3 5 7 11 13 17 19 23"
    items = benchmark(
        spark,
        [
            (1, short_item),
            (1, short_item),
            (None, numeric_item),
            (3, "too short"),
            (4, None),
            (5, ""),
        ],
    )
    rows = [
        (1, among_prose(short_item)),
        (1, among_prose(short_item)),
        (2, numeric_item),
        (3, "continue 1 2 3 4 5 6 7 8 9"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (4, "too, long"), (5, None), (None, short_item)])
    )
    assert collect_sorted_rows(find_leaks(docs, items), "doc_id", "item_id") == [
        (1, 1),
        (2, None),
    ]
    assert collect_sorted_rows(drop_contaminated(docs, items)) == collect_sorted_rows(
        docs.where("doc_id IS NULL OR doc_id > 2")
    )


def test_short_item_requires_full_verbatim_match_in_any_row_of_a_doc_id(spark):
    items = benchmark(spark, [(1, "Who wrote Moby Dick?"), (2, "Serendipity")])
    texts = [
        "who wrote moby dick",
        "Who wrote Jane Eyre?",
        "Who wrote Moby?",
        "SERENDIPITY!",
    ]
    docs = documents(spark, [*enumerate(map(among_prose, texts)), (0, "another text")])
    assert collect_sorted_rows(find_leaks(docs, items)) == [
        (0, 1, 4, 1.0, False),
        (3, 2, 1, 1.0, False),
    ]


def test_matches_multiword_slots_in_documents_and_benchmark_items(spark):
    question = "{} ran {} in {} and won {}. How fast did {} run?"
    slot_values = [
        ("Tom", "5 miles", "30 minutes", "7 dollars", "Tom"),
        ("Ann Lee", "8km", "forty-five minutes", "$20", "Ann Lee"),
        ("Jean-Luc", "two hundred feet", "9 seconds", "€3", "Jean-Luc"),
        ("Ann Lee", "8 km", "45 minutes", "$20", "Ann Smith"),
        ("Ann. Lee", "8 km", "45 minutes", "$20", "Ann. Lee"),
    ]
    texts = [question.format(*values) for values in slot_values]
    leaks = find_leaks(
        documents(spark, enumerate(map(among_prose, texts))),
        benchmark(spark, enumerate(texts[:2])),
    )
    expected = [
        (doc_id, item_id, doc_id != item_id)
        for doc_id in range(3)
        for item_id in range(2)
    ]
    assert (
        collect_sorted_rows(leaks, "doc_id", "item_id", "reparameterised") == expected
    )


def test_ignores_shared_instruction_but_flags_all_items_of_shared_template(spark):
    instruction = f"{make_random_text(70, 9)} {{}} {make_random_text(71, 9)}"
    items = [
        (n, f"{instruction.format(n)} {make_random_text(1000 + n, 3 + n % 20)}")
        for n in range(200)
    ]
    items += [
        (n, QUESTION_TEMPLATE.format(**ORIGINAL_VALUES | {"x": n}))
        for n in range(200, 210)
    ]
    rows = [
        (n, f"{instruction.format(n)} {make_random_text(2000 + n, 20)}")
        for n in range(200)
    ]
    rows += [
        (300, among_prose(items[0][1])),
        (301, make_random_text(1019, 22)),
        (302, QUESTION_TEMPLATE.format(**PERTURBED_VALUES)),
    ]
    leaks = find_leaks(documents(spark, rows), benchmark(spark, items))
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == [
        (300, 0),
        (301, 19),
        *((302, n) for n in range(200, 210)),
    ]


def test_boilerplate_only_item_requires_full_match(spark):
    boilerplate = make_random_text(72, 20)
    items = benchmark(
        spark,
        [
            (0, boilerplate),
            *((n, f"{boilerplate} {make_random_text(n, 5)}") for n in range(1, 9)),
        ],
    )
    docs = documents(
        spark, [(1, f"see {boilerplate}"), (2, boilerplate.rpartition(" ")[0])]
    )
    assert collect_sorted_rows(find_leaks(docs, items), "doc_id", "item_id") == [(1, 0)]


def test_template_variants_match_brute_force_slot_comparison(spark):
    rng = random.Random(2)
    values_by_type = {"name": ["Ann", "Bo", "Cy"], "number": ["1", "2", "3"]}
    templates = [
        [
            (make_random_text(f"{n} {slot}", 1), rng.choice(list(values_by_type)))
            for slot in range(4)
        ]
        for n in range(4)
    ]

    def sample_variants(count):
        sampled_templates = [rng.choice(templates) for _ in range(count)]
        return [
            [
                (word, slot_type, rng.choice(values_by_type[slot_type]))
                for word, slot_type in template
            ]
            for template in sampled_templates
        ]

    def is_leak(item, doc):
        substitutions = {
            (slot_type, item_value, doc_value)
            for (_, slot_type, item_value), (*_, doc_value) in zip(
                item, doc, strict=True
            )
        }
        names = [
            doc_value
            for slot_type, _, doc_value in substitutions
            if slot_type == "name"
        ]
        is_consistent = len(substitutions) == len(
            {item_value for _, item_value, _ in substitutions}
        )
        return (
            item[0][0] == doc[0][0] and is_consistent and len(names) == len(set(names))
        )

    def render_rows(variants):
        return enumerate(
            " ".join(f"{word} {value}" for word, _, value in variant)
            for variant in variants
        )

    items = sample_variants(20)
    docs = sample_variants(150)
    expected = [
        (doc_id, item_id)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if is_leak(item, doc)
    ]
    leaks = find_leaks(
        documents(spark, render_rows(docs)), benchmark(spark, render_rows(items))
    )
    assert (
        len(expected) > 50
        and collect_sorted_rows(leaks, "doc_id", "item_id") == expected
    )


def test_empty_tables_have_no_leaks(spark):
    assert (
        collect_sorted_rows(
            find_leaks(
                documents(spark, [(1, make_random_text(1, 20))]), benchmark(spark, [])
            )
        )
        == []
    )
    assert (
        collect_sorted_rows(
            find_leaks(
                documents(spark, []), benchmark(spark, [(1, make_random_text(1, 20))])
            )
        )
        == []
    )
