"""All chat turns in these tests are synthetic."""

import random
from os.path import commonprefix

import pytest

from playmart.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

PLAIN_TEMPLATE = ChatTemplate("[", ":", "]", trained_roles=("a",), missing_role="?")


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def make_dialogue_df(spark, *texts):
    return make_turns_df(
        spark,
        [
            (1, turn, "ua"[turn % 2], text)
            for turn, text in reversed(list(enumerate(texts)))
        ],
    )


def masked(text, spans):
    return [text[start:end] for start, end in spans]


@pytest.mark.parametrize("turns_per_row", [1024, 2])
def test_prompt_ends_at_first_divergence_even_if_later_turns_match(
    spark, turns_per_row
):
    chosen_df = make_dialogue_df(spark, "hi", "yes?", "why", "sö🙂", "ok", "bye")
    rejected_df = make_dialogue_df(spark, "hi", "yes?", "why", "no", "ok", "bye", "hm")
    parts = sorted(
        format_preferences(
            chosen_df, rejected_df, PLAIN_TEMPLATE, turns_per_row
        ).collect()
    )
    assert len(parts) == -(-7 // turns_per_row)
    assert "".join(part.prompt for part in parts) == "[u:hi][a:yes?][u:why]"
    assert "".join(part.chosen for part in parts) == "[a:sö🙂][u:ok][a:bye]"
    assert "".join(part.rejected for part in parts) == "[a:no][u:ok][a:bye][u:hm]"
    assert [
        text for part in parts for text in masked(part.chosen, part.chosen_mask)
    ] == ["sö🙂]", "bye]"]
    assert [
        text for part in parts for text in masked(part.rejected, part.rejected_mask)
    ] == ["no]", "bye]"]


@pytest.mark.usefixtures("either_ordering")
def test_pairs_match_python_reference_with_arbitrary_turn_numbers(spark):
    rng = random.Random(1)
    rows = ([], [])
    expected = {}
    for conv_id in range(60):
        dialogues = [
            [("ua"[n % 2], rng.choice("xxxxxy")) for n in range(rng.randint(1, 7))]
            for _ in rows
        ]
        for dialogue, side_rows in zip(dialogues, rows, strict=True):
            turn_numbers = sorted(rng.sample(range(-2000, 9000), len(dialogue)))
            turn_rows = [
                (conv_id, number, *turn)
                for number, turn in zip(turn_numbers, dialogue, strict=True)
            ]
            side_rows += turn_rows * rng.randint(1, 2)
        prompt = commonprefix(dialogues)
        completions = [dialogue[len(prompt) :] for dialogue in dialogues]
        texts = [
            "".join(f"[{role}:{text}]" for role, text in part)
            for part in (prompt, *completions)
        ]
        is_trainable = max(map(len, dialogues)) <= 4 and all(
            "[a:" in text for text in texts[1:]
        )
        expected[conv_id] = (*texts, -(-max(map(len, dialogues)) // 4), is_trainable)

    actual = sorted(
        format_preferences(
            make_turns_df(spark, rows[0]),
            make_turns_df(spark, rows[1]),
            PLAIN_TEMPLATE,
            turns_per_row=4,
        ).collect()
    )
    for conv_id, expected_pair in expected.items():
        parts = [row for row in actual if row.conv_id == conv_id]
        texts = [
            "".join(part[name] for part in parts)
            for name in ("prompt", "chosen", "rejected")
        ]
        assert (
            *texts,
            len(parts),
            any(part.is_trainable for part in parts),
        ) == expected_pair


def test_handles_edge_case_conversations(spark):
    long_text = "x" * 200_000
    shared_rows = [
        (1, 0, "u", "same"),
        (2, None, None, None),
        (2, 0, "u", "b"),
        (2, 0, "u", "a"),
        (None, 0, "u", "lost"),
    ]
    chosen = [
        *shared_rows,
        *shared_rows,
        (2, 1, "a", long_text),
        (3, 0, "a", "alone"),
        (4, 0, "a", "role"),
        (5, 10, "u", "renumbered"),
    ]
    rejected = [
        *shared_rows,
        (2, 1, "a", ""),
        (4, 0, "u", "role"),
        (5, 0, "u", "renumbered"),
        (5, 1, "a", "more"),
    ]
    pairs_df = format_preferences(
        make_turns_df(spark, chosen), make_turns_df(spark, rejected), PLAIN_TEMPLATE
    )
    assert collect_sorted_rows(
        pairs_df,
        "conv_id",
        "prompt_turns",
        "prompt",
        "chosen",
        "rejected",
        "is_trainable",
    ) == [
        (1, 1, "[u:same]", "", "", False),
        (2, 3, "[?:][u:a][u:b]", f"[a:{long_text}]", "[a:]", True),
        (3, 0, "", "[a:alone]", "", False),
        (4, 0, "", "[a:role]", "[u:role]", False),
        (5, 1, "[u:renumbered]", "", "[a:more]", False),
    ]
    assert (
        collect_sorted_rows(
            format_preferences(make_turns_df(spark, []), make_turns_df(spark, []))
        )
        == []
    )


def test_defaults_to_chatml_and_uses_no_python_udfs(spark, capsys):
    chosen_df, rejected_df = (
        make_turns_df(spark, [(1, 0, "user", "q"), (1, 1, "assistant", answer)])
        for answer in "yn"
    )
    pairs_df = format_preferences(chosen_df, rejected_df)
    expected = (
        "<|im_start|>user\nq<|im_end|>\n",
        "<|im_start|>assistant\ny<|im_end|>\n",
        [(22, 34)],
    )
    assert collect_sorted_rows(pairs_df, "prompt", "chosen", "chosen_mask") == [
        expected
    ]
    pairs_df.explain()
    assert "Python" not in capsys.readouterr().out
