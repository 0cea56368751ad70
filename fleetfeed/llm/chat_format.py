"""Format conversations as training text, with round-trip validation.

Each turn is rendered, parsed back and compared with the original. On a mismatch, it is retried
with stricter escaping, so text that does not conflict with the template is left unchanged.
Only built-in Spark expressions are used.
"""

import re
from collections.abc import Callable
from dataclasses import astuple, dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfeed.llm.support.columns import extract_spans, let, null_to_empty
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.operators.rows import project_once

TURNS_PER_PART = 64


@dataclass(frozen=True)
class ChatTemplate:
    r"""Chat template with the grammar `conversation = { role_begin role role_end text turn_end }`.

    Control strings in a role or text are escaped with a backslash after their first character:
    `</s>` becomes `<\/s>`. Content that already looks escaped gets an additional backslash.
    """

    role_begin: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self) -> None:
        controls = astuple(self)
        if len(set(controls)) < 3 or any(len(c) < 2 or "\\" in c for c in controls):
            raise ValueError(
                "control strings must differ, be long enough and hold no backslash"
            )
        for a, b in product(controls, repeat=2):
            if (a != b and a in b) or any(
                b.startswith(a[offset:]) for offset in range(1, len(a))
            ):
                raise ValueError(f"the control strings {a} and {b} can overlap")

    def _before_rest(self, backslashes: str) -> str:
        """Build a regex for the first character of a control string with `backslashes` after it."""
        patterns = (
            f"{re.escape(c[0])}(?={backslashes}{re.escape(c[1:])})"
            for c in astuple(self)
        )
        return f"({'|'.join(patterns)})"

    def escapes(self) -> list[Callable[[Column], Column]]:
        """Ever more thorough escapes: of nothing, of control strings, and of look-alikes too."""
        return [
            lambda content: content,
            lambda content: F.regexp_replace(content, self._before_rest(""), r"$1\\"),
            lambda content: F.regexp_replace(
                content, self._before_rest(r"\\*+"), r"$1\\"
            ),
        ]

    def unescape(self, content: Column) -> Column:
        return F.regexp_replace(content, self._before_rest(r"\\++") + r"\\", "$1")

    def render(self, turn: Column) -> Column:
        """Render a struct of `role` and `text` as a string. Both must already be escaped."""
        role_begin, role_end, turn_end = map(F.lit, astuple(self))
        return F.concat(role_begin, turn["role"], role_end, turn["text"], turn_end)

    def parse(self, formatted: Column) -> Column:
        """Parse text into an array of (`role`, `text`) structs; null if it violates the grammar."""
        control_pattern = "|".join(map(re.escape, astuple(self)))
        delimiters = F.array_join(
            F.regexp_extract_all(formatted, F.lit(control_pattern), 0), ""
        )

        def build_turns(fields: Column) -> Column:
            n_turns = F.floor(F.size(fields) / 3).cast("int")
            between_turns = F.filter(fields, lambda _, index: index % 3 == 0)
            in_order = delimiters == F.repeat(F.lit("".join(astuple(self))), n_turns)
            return F.when(
                in_order & (F.array_join(between_turns, "") == ""),
                F.transform(
                    F.array_repeat(F.lit(0), n_turns),
                    lambda _, n: _turn_struct(
                        *(self.unescape(fields[3 * n + k]) for k in (1, 2))
                    ),
                ),
            )

        return let(F.split(formatted, control_pattern), build_turns)


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _part_index(turns_per_part: int | None) -> Column:
    return (
        F.expr(f"turn DIV {turns_per_part}") if turns_per_part else F.expr("0L")
    ).alias("part")


def _escape_for_round_trip(
    role: Column, text: Column, template: ChatTemplate
) -> Column:
    """Apply the minimal escaping needed for the turn to round-trip through render and parse."""

    def validate_round_trip(turn: Column) -> Column:
        return F.when(
            template.parse(template.render(turn)) == F.array(_turn_struct(role, text)),
            turn,
        )

    attempts = (
        let(_turn_struct(escape(role), escape(text)), validate_round_trip)
        for escape in template.escapes()
    )
    return F.coalesce(
        *attempts, F.raise_error("the chat template cannot represent a turn")
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int | None = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training text.

    Returns `conv_id`, `part`, `formatted`, `loss_spans` (`start` and `stop` code point offsets of
    each `loss_role` text in `formatted`) and `n_escaped` (the number of escaped turns).

    Turns are rendered and validated before the shuffle. Each range of `turns_per_part` turn numbers
    then forms a separate `part`, which distributes very long conversations across tasks. Pass None
    to disable splitting. Concatenating the parts in order yields the full text.

    A null role or text is treated as empty, and any role is allowed. Text is never truncated. Null
    turn numbers sort last, ties are broken by role and text, and duplicate rows produce duplicate
    turns. Rows with a null `conv_id` form one conversation. Empty input produces no rows. Other
    columns are ignored.
    """
    role, text = (
        F.make_valid_utf8(null_to_empty(name)).alias(name) for name in ("role", "text")
    )
    normalized_df = turns.select(
        "conv_id", _part_index(turns_per_part), "turn", role, text
    )
    escaped = _escape_for_round_trip(F.col("role"), F.col("text"), template)
    escaped_df = normalized_df.select("*", project_once({"safe": escaped})).select(
        "conv_id",
        "part",
        "turn",
        "safe",
        (F.col("role") == loss_role).alias("has_loss"),
        F.nullif(_turn_struct(F.col("role"), F.col("text")), F.col("safe")).alias(
            "before_escaping"
        ),
    )

    rendered_turn = template.render(F.col("safe"))
    cumulative_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(F.asc_nulls_last("turn"), F.coalesce("before_escaping", "safe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stop = F.sum(F.length(rendered_turn)).over(cumulative_window) - len(
        template.turn_end
    )
    span = F.struct((F.col("stop") - F.length("safe.text")).alias("start"), "stop")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("stop", rendered_turn.alias("piece")))
    )
    return (
        escaped_df.withColumn("stop", stop)
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(sorted_turns["piece"], "").alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("has_loss"), span))).alias(
                "loss_spans"
            ),
            F.count("before_escaping").alias("n_escaped"),
        )
    )


def digest_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the reparsed turns and the text selected by the loss mask.

    Each part is parsed independently. SHA-256 digests cannot be merged, so multi-part conversations
    need their full text shuffled. For single-part conversations, only the digests are shuffled.
    """
    parsed = template.parse(F.col("formatted"))
    loss_texts = F.transform(
        extract_spans(F.col("formatted"), F.col("loss_spans")),
        lambda text: template.unescape(text),
    )
    join_key = F.struct("conv_id").alias("key")
    part_counts_df = (
        turns.select(join_key, _part_index(TURNS_PER_PART))
        .distinct()
        .groupBy("key")
        .count()
    )
    multipart_lookup = LookupTable.of(part_counts_df.filter("count > 1"))
    parts_df = format_conversations(turns, template).select(
        "*",
        join_key,
        project_once({"parsed": parsed, "loss": F.array_join(loss_texts, "")}),
    )
    serialized_turns = F.expr(
        r"array_join(transform(parsed, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    is_single_part = F.col("count").isNull()

    def digest(text: Column) -> Column:
        hash_or_text = (
            F.when(is_single_part, F.sha2(text, 256)).otherwise(text).alias("piece")
        )
        sorted_parts = F.sort_array(
            F.collect_list(F.struct(F.isnull("part"), "part", hash_or_text))
        )
        concatenated = F.array_join(sorted_parts["piece"], "")
        return F.when(F.bool_and(is_single_part), concatenated).otherwise(
            F.sha2(concatenated, 256)
        )

    return (
        multipart_lookup.attach(parts_df, ["key"], spread_by="part")
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("parsed")).alias("n_turns"),
            digest(serialized_turns).alias("turns_sha256"),
            F.sum(F.length("loss")).alias("loss_chars"),
            digest(F.col("loss")).alias("loss_sha256"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
            F.sum("n_escaped").alias("n_escaped"),
        )
    )
