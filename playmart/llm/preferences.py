"""Format chosen and rejected conversations for preference training, using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.ordering import OrderedGroups
from playmart.operators.relational import skew_join
from playmart.scratch import materialize

TURNS_PER_ROW = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``separator``, text, ``closing``. Defaults to the ChatML format."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of structs with ``role`` and ``text`` as a single string."""
        rendered = F.transform(
            turns,
            lambda turn: F.concat(self._header(turn), turn.text, F.lit(self.closing)),
        )
        return F.array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as spans of ``render(turns)``: the text and closing of each turn by a trained role."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.at + F.length(self._header(turn))
            end = start + F.length(turn.text) + len(self.closing)
            extended = F.array_append(
                acc.spans, F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn.role.isin(*self.trained_roles), extended).otherwise(
                acc.spans
            )
            return F.struct(end.alias("at"), spans.alias("spans"))

        initial_value = F.expr(
            "struct(0 AS at, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
        )
        return F.aggregate(
            turns, initial_value, accumulate_spans, lambda acc: acc.spans
        )

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn.role, F.lit(self.separator))


CHATML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Render each pair of conversations as a shared prompt and two completions with loss masks.

    Both inputs have one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are paired
    by id, and the prompt is their longest common prefix of turns, compared by role and text. The result has
    ``conv_id``, ``part``, ``prompt_turns``, ``prompt``, ``chosen``, ``chosen_mask``, ``rejected``,
    ``rejected_mask`` and ``is_trainable``, which is true if the row is a complete pair and neither mask is empty.
    A mask lists the spans of its completion to train on, as zero-based, end-exclusive character offsets.

    Turn numbers are only used for ordering, so they may have gaps and differ between the sides. Each pair produces
    one row, with part 0, unless a side has more than ``turns_per_row`` turns. Such pairs are split into multiple
    parts, whose prompts and completions must be concatenated.

    Null texts are treated as empty, null roles default to the template's ``missing_role``, and null turn numbers
    sort first. Rows are deduplicated, and ties on turn number are broken by role and text. Rows with a null id are
    dropped. A missing side is treated as an empty conversation, and identical conversations have empty
    completions. Texts are never truncated or escaped, other columns are ignored, and empty inputs produce no rows.
    """
    sides = _normalize_turns(chosen, True, template).union(
        _normalize_turns(rejected, False, template)
    )
    turn_counts = sides.groupBy("conv_id", "is_chosen").count()
    long_ids = materialize(
        turn_counts.where(F.col("count") > turns_per_row).select("conv_id").distinct()
    )
    long_pairs = materialize(
        _assign_parts(skew_join(sides, long_ids, "conv_id", "left_semi"), turns_per_row)
    )
    first_divergent_part = F.expr("min(part) FILTER (WHERE chosen != rejected) AS fork")
    last_part = F.expr("max(part) AS last_part")
    divergences = materialize(
        _align_turns(long_pairs).groupBy("conv_id").agg(first_divergent_part, last_part)
    )
    turns = (
        skew_join(sides, long_ids, "conv_id", "left_anti")
        .selectExpr("*", "0L AS part")
        .unionByName(long_pairs)
    )

    parts = skew_join(_align_turns(turns), divergences, "conv_id", "left").withColumn(
        "common", F.expr("if(part > fork, 0, common)")
    )
    columns = {
        "prompt_turns": F.col("common"),
        "prompt": template.render(F.expr("slice(chosen, 1, common)")),
    }
    for side in ("chosen", "rejected"):
        completion = F.expr(f"slice({side}, common + 1, size({side}))")
        columns |= {
            side: template.render(completion),
            f"{side}_mask": template.mask(completion),
        }
    rendered = parts.select(
        "conv_id",
        "part",
        "last_part",
        *(column.alias(name) for name, column in columns.items()),
    )
    is_trainable = F.expr(
        "coalesce(last_part, 0) = 0 AND size(chosen_mask) > 0 AND size(rejected_mask) > 0"
    )
    return rendered.withColumn("is_trainable", is_trainable).drop("last_part")


def _assign_parts(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Assign each distinct turn a ``part`` based on its position within its side of the pair."""
    numbered = OrderedGroups.of(
        turns, ["conv_id", "is_chosen"], ["turn", "role", "text"]
    ).with_position("position")
    return (
        numbered.rows()
        .withColumn("part", F.expr(f"(position - 1) div {turns_per_row}"))
        .drop("position")
    )


def _normalize_turns(
    conversations: DataFrame, is_chosen: bool, template: ChatTemplate
) -> DataFrame:
    return conversations.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(is_chosen).alias("is_chosen"),
    )


def _align_turns(turns: DataFrame) -> DataFrame:
    """Return each part's sorted ``chosen`` and ``rejected`` turns, and the length of their ``common`` prefix."""
    sides = (
        F.expr(
            f"array_sort(collect_set(struct(turn, role, text)) FILTER (WHERE {condition})) AS {side}"
        )
        for side, condition in (("chosen", "is_chosen"), ("rejected", "NOT is_chosen"))
    )
    unnumbered = {
        side: F.transform(side, lambda turn: turn.dropFields("turn"))
        for side in ("chosen", "rejected")
    }
    match_flags = "array_append(zip_with(chosen, rejected, (a, b) -> a <=> b), false)"
    parts = turns.groupBy("conv_id", "part").agg(*sides).withColumns(unnumbered)
    return parts.withColumn(
        "common", F.expr(f"int(array_position({match_flags}, false)) - 1")
    )
