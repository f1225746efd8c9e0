"""Format conversations for training: validate role order, add turn markers and build the loss mask.

Uses only built-in Spark expressions, generated from a `ChatTemplate`.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.corpus import text_or_empty

# Sink state entered after a turn that the template does not allow. It has no outgoing transitions.
_REJECTED_STATE = ""


@dataclass(frozen=True)
class TurnFormat:
    """The markers that wrap a role's text, and whether that text contributes to the loss."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role turn formats, plus a finite-state machine that defines the valid role order.

    `transitions[state][role]` is the next state. A role missing from `formats` is rendered with its
    name between the first two `other_markers`, and its text is terminated by the third. With
    `learn_closing`, the closing marker of a text included in the loss is included as well.
    """

    formats: Mapping[str, TurnFormat]
    transitions: Mapping[str, Mapping[str, str]]
    start: str
    accepting: tuple[str, ...]
    begin: str = "<s>"
    other_markers: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    learn_closing: bool = False

    def __post_init__(self):
        if len(set(self.openings)) < len(self.openings):
            raise ValueError("each role needs an opening marker of its own")
        for a, b in product(self.control_strings, repeat=2):
            if len(a) < 2 or "\\" in a:
                raise ValueError(f"marker {a!r} needs two characters and no backslash")
            if (a != b and a in b) or any(
                b.startswith(a[i:]) for i in range(1, len(a))
            ):
                raise ValueError(
                    f"markers {a!r} and {b!r} overlap, so a text could forge one"
                )

    @property
    def openings(self) -> list[str]:
        return [*(fmt.opening for fmt in self.formats.values()), self.other_markers[0]]

    @property
    def closings(self) -> list[str]:
        return [*(fmt.closing for fmt in self.formats.values()), self.other_markers[2]]

    @property
    def control_strings(self) -> list[str]:
        return sorted({self.begin, *self.openings, *self.closings, *self.other_markers})


INSTRUCT_TEMPLATE = ChatTemplate(
    formats={
        "system": TurnFormat("[SYSTEM]", "[/SYSTEM]"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[REPLY]", "</s>", loss=True),
    },
    transitions={
        "new": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    start="new",
    accepting=("answered",),
)


def _build_marker_pattern(markers: list[str]) -> str:
    return "|".join(map(re.escape, markers))


def escape(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Double each backslash, and insert one after the first character of each control string."""
    return F.regexp_replace(
        text, rf"(?s)(?=\\|{_build_marker_pattern(template.control_strings)}).", r"$0\\"
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _run_state_machine(
    roles: Column, start_state: str, template: ChatTemplate
) -> Column:
    """Return the final state after consuming `roles`, and the number of valid transitions."""

    def step(acc: Column, role: Column) -> Column:
        next_state = F.lit(_REJECTED_STATE)
        for from_state, role_transitions in template.transitions.items():
            for allowed_role, to_state in role_transitions.items():
                is_match = (acc.state == from_state) & (role == allowed_role)
                next_state = F.when(is_match, to_state).otherwise(next_state)
        n_allowed = acc.n_allowed + (next_state != _REJECTED_STATE).cast("int")
        return F.struct(next_state.alias("state"), n_allowed.alias("n_allowed"))

    initial = F.struct(F.lit(start_state).alias("state"), F.lit(0).alias("n_allowed"))
    return F.aggregate(roles, initial, step)


def _validate_turn_order(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each block's `part` index, conversation `status` and valid-turn limit `n_allowed`.

    Each block is evaluated from every possible start state, so the per-conversation task only has
    to compose the precomputed outcomes.
    """
    states = {template.start, *template.transitions}
    states.update(
        *(
            role_transitions.values()
            for role_transitions in template.transitions.values()
        )
    )
    states = sorted(states)
    outcomes = F.map_from_arrays(
        F.lit(states),
        F.array(
            *(_run_state_machine(F.col("roles"), state, template) for state in states)
        ),
    )

    def apply_block(acc: Column, block: Column) -> Column:
        outcome = block.outcomes[acc.state].withField("block", block.block)
        return F.when(acc.state == _REJECTED_STATE, acc).otherwise(outcome)

    initial = F.struct(
        F.lit(template.start).alias("state"),
        F.lit(0).alias("n_allowed"),
        F.lit(0).cast("long").alias("block"),
    ).cast("struct<state: string, n_allowed: int, block: bigint>")
    run, block = F.col("run"), F.col("block")
    status = (
        F.when(run.state == _REJECTED_STATE, "out_of_order")
        .when(run.state.isin(*template.accepting), "complete")
        .otherwise("unfinished")
    )
    n_allowed = F.when(block < run.block, 2**31 - 1).when(
        block == run.block, run.n_allowed
    )
    return (
        turns.groupBy("conversation", "block")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role"))).role.alias("roles"))
        .withColumn("outcomes", outcomes)
        .groupBy("conversation")
        .agg(F.collect_list(F.struct("block", "outcomes")).alias("blocks"))
        .withColumn("blocks", F.array_sort("blocks", _compare_blocks))
        .withColumn("run", F.aggregate("blocks", initial, apply_block))
        .select(
            "conversation", "run", F.posexplode("blocks.block").alias("part", "block")
        )
        .select(
            "conversation",
            "block",
            "part",
            status.alias("status"),
            F.coalesce(n_allowed, F.lit(0)).alias("n_allowed"),
        )
    )


def _compare_blocks(a: Column, b: Column) -> Column:
    return (a.block > b.block).cast("int") - (a.block < b.block).cast("int")


def _build_segment(text: Column | str, loss: bool, in_order: Column | bool) -> Column:
    fields = {"text": text, "loss": loss, "in_order": in_order}
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _build_turn_segments(
    turn: Column, in_order: Column, template: ChatTemplate
) -> Column:
    role_prefix, role_suffix, closing = template.other_markers
    fallback_texts = (
        role_prefix,
        escape(turn.role, template),
        role_suffix,
        turn.text,
        closing,
    )
    segments = F.array(
        *(_build_segment(text, False, in_order) for text in fallback_texts)
    )
    for role, fmt in template.formats.items():
        role_segments = F.array(
            _build_segment(fmt.opening, False, in_order),
            _build_segment(turn.text, fmt.loss, in_order),
            _build_segment(fmt.closing, fmt.loss and template.learn_closing, in_order),
        )
        segments = F.when(turn.role == role, role_segments).otherwise(segments)
    return segments


def format_chats(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE, part_turns: int = 1024
) -> DataFrame:
    """Format rows of `conv_id, turn, role, text` as `conv_id, part, status, segments`.

    Concatenating the segments' `text` yields the formatted conversation. Each segment has a `loss`
    flag for the loss mask and an `in_order` flag for whether the role order was still valid at its
    turn. `status` is `complete`, `unfinished` or `out_of_order`. All conversations are formatted
    regardless of status; filtering is left to the caller.

    Each conversation produces one row per range of `part_turns` turn numbers, indexed from 0 in
    `part`, so that a very long conversation is distributed across many tasks.

    A null text or role is treated as empty, a null turn sorts last, and null ids are grouped into
    one conversation. Rows with the same turn number, including duplicates, are all retained and
    ordered by role and escaped text. Other columns are ignored, and empty input returns no rows.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    turns = turns.select(
        "conv_id",
        F.to_json(F.struct("conv_id")).alias("conversation"),
        F.call_function("div", turn, F.lit(part_turns)).alias("block"),
        turn.alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        escape(text_or_empty(), template).alias("text"),
    )
    blocks = turns.groupBy("conversation", "block").agg(
        F.first("conv_id").alias("conv_id"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"),
    )
    body = F.flatten(
        F.transform(
            "turns",
            lambda row, i: _build_turn_segments(row, i < F.col("n_allowed"), template),
        )
    )
    begin = F.array_repeat(
        _build_segment(template.begin, False, True), (F.col("part") == 0).cast("int")
    )
    return blocks.join(
        _validate_turn_order(turns, template), ["conversation", "block"]
    ).select("conv_id", "part", "status", F.concat(begin, body).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.concat_ws("", segments.text)


def loss_text(segments: Column) -> Column:
    """Return the unescaped text of all segments that contribute to the loss."""
    return unescape(formatted_text(F.filter(segments, lambda segment: segment.loss)))


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse a formatted conversation back into an array of `role, text` structs."""

    def strip_markers(raw_turn: Column, opening: str, closing: str) -> Column:
        length = F.length(raw_turn) - len(opening) - len(closing)
        return F.substring(raw_turn, len(opening) + 1, length)

    def build_turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    def parse_turn(raw_turn: Column) -> Column:
        role_prefix, role_suffix, closing = template.other_markers
        role_and_text = F.split(
            strip_markers(raw_turn, role_prefix, closing), re.escape(role_suffix), 2
        )
        parsed = build_turn(unescape(F.get(role_and_text, 0)), F.get(role_and_text, 1))
        for role, fmt in template.formats.items():
            role_turn = build_turn(
                F.lit(role), strip_markers(raw_turn, fmt.opening, fmt.closing)
            )
            parsed = F.when(raw_turn.startswith(fmt.opening), role_turn).otherwise(
                parsed
            )
        return parsed

    pattern = f"(?s)(?:{_build_marker_pattern(template.openings)}).*?(?:{_build_marker_pattern(template.closings)})"
    return F.transform(F.regexp_extract_all(formatted, F.lit(pattern), 0), parse_turn)
