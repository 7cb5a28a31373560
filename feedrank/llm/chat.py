"""Render conversations as training text after a minimum-cost repair of their role order.

Each conversation is split into parts that cover a bounded range of turn numbers, so no task has to hold
all of a very long conversation. First, each part's minimum cost is computed for every pair of automaton
states. These small cost tables determine the states at the part boundaries, and each part is then repaired
between its two boundary states. The total cost is minimal for the whole conversation.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    lower,
    replace,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedrank.llm.batches import sanitize_text
from feedrank.llm.roles import (
    ASSISTANT,
    ALLOWED_TRANSITIONS,
    ROLE_ALIASES,
    START,
    Costs,
    cheapest_paths,
    closing_roles,
)
from feedrank.operators.joins import lookup_join
from feedrank.sources.scratch import materialize

_PART_KEY_FIELDS = [("conv_id", pa.int64()), ("part", pa.int64())]
_BOUNDARY_FIELDS = [("before", pa.string()), ("after", pa.string())]
_PART_COSTS_SCHEMA = pa.schema(
    [*_PART_KEY_FIELDS, *_BOUNDARY_FIELDS, ("cost", pa.int64())]
)
_PART_BOUNDARIES_SCHEMA = pa.schema(
    [*_PART_KEY_FIELDS, *_BOUNDARY_FIELDS, ("is_last", pa.bool_())]
)
RENDERED_SCHEMA = pa.schema(
    [
        *_PART_KEY_FIELDS,
        ("text", pa.string()),
        ("roles", pa.list_(pa.string())),
        (
            "assistant_spans",
            pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
        ),
        *[(name, pa.int64()) for name in ("merges", "relabels", "insertions", "cost")],
    ]
)


@dataclass(frozen=True)
class Template:
    """Chat template defining the message delimiters and the separator for merged turns. Defaults to ChatML.

    `marker` is the prefix of the template's special tokens. It is replaced with `escaped_marker` in each
    turn's text, so that a turn cannot inject a forged message.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    marker: str = "<|"
    escaped_marker: str = "< |"


def format_chats(
    turns: DataFrame,
    template: Template = Template(),
    costs: Costs = Costs(),
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Repair and render `turns` (`conv_id`, `turn`, `role`, `text`) as rows of `RENDERED_SCHEMA`.

    A conversation with turn numbers in [0, `turns_per_part`) produces one row. For a longer one, concatenate
    the text of its rows in `part` order. `roles` lists the roles of the messages that start in a row,
    `assistant_spans` holds the code point ranges of its assistant text, and the counts report the repairs.

    Exact duplicate rows are dropped. Turns with the same number are ordered by role and text, and null turn
    numbers sort last. Null text is treated as empty. A null or unknown role becomes user or assistant at no
    cost. A turn with a null `conv_id` is treated as its own conversation. Other columns are ignored.
    """
    role = coalesce(
        *(
            when(lower(trim("role")).isin(*names), role)
            for role, names in ROLE_ALIASES.items()
        )
    )
    text = replace(
        sanitize_text("text"), lit(template.marker), lit(template.escaped_marker)
    )
    turns = turns.select(
        col("conv_id").cast("long"),
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        role.alias("role"),
        text.alias("text"),
    )
    part_index = expr(f"turn div {int(turns_per_part)}")
    turn_hash = xxhash64("turn", "role", "text")
    turns = turns.withColumn(
        "part", when(isnull("conv_id"), turn_hash).otherwise(part_index)
    )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rendered = [
                _render_part(part.as_py(), template, costs)
                for part in batch.to_struct_array()
            ]
            yield pa.RecordBatch.from_pylist(rendered, RENDERED_SCHEMA)

    parts = _parts(turns).join(
        _boundary_states(turns, costs), ["conv_id", "part"], "left"
    )
    return parts.mapInArrow(render_batches, from_arrow_schema(RENDERED_SCHEMA))


def _parts(turns: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_set(struct("turn", "role", "text")))
    return turns.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))


def _boundary_states(turns: DataFrame, costs: Costs) -> DataFrame:
    """Return the start and end states of each part of every multi-part conversation."""

    def compute_part_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cost_rows = [
                part | {"before": start_state, "after": end_state, "cost": cost}
                for part in batch.to_pylist()
                for start_state in ALLOWED_TRANSITIONS
                for end_state, (cost, _) in cheapest_paths(
                    start_state, map(costs.moves.get, part["roles"])
                ).items()
            ]
            yield pa.RecordBatch.from_pylist(cost_rows, _PART_COSTS_SCHEMA)

    def resolve_boundaries(cost_table: pa.Table) -> pa.Table:
        transitions: dict[int, dict] = {}
        for row in cost_table.sort_by(
            [(name, "ascending") for name in ("part", "before", "after")]
        ).to_pylist():
            transitions.setdefault(row["part"], {})[row["before"], row["after"]] = (
                row["cost"],
                row,
            )
        paths = cheapest_paths(START, transitions.values())
        _, best_path = paths[
            costs.best_end({state: cost for state, (cost, _) in paths.items()})
        ]
        return pa.Table.from_pylist(
            [row | {"is_last": row is best_path[-1]} for row in best_path],
            _PART_BOUNDARIES_SCHEMA,
        )

    conversations = turns.groupBy("conv_id").agg(
        (F.min("part") < F.max("part")).alias("is_long")
    )
    multipart_turns = lookup_join(
        turns, materialize(conversations.where("is_long")), ["conv_id"], "left_semi"
    )
    part_roles = _parts(multipart_turns).select(
        "conv_id", "part", col("turns.role").alias("roles")
    )
    part_costs = part_roles.mapInArrow(
        compute_part_costs, from_arrow_schema(_PART_COSTS_SCHEMA)
    )
    return part_costs.groupBy("conv_id").applyInArrow(
        resolve_boundaries, from_arrow_schema(_PART_BOUNDARIES_SCHEMA)
    )


@dataclass
class _Transcript:
    """Builder for the rendered text of one part."""

    template: Template
    open_role: str
    pieces: list[str] = field(default_factory=list)
    size: int = 0
    roles: list[str] = field(default_factory=list)
    assistant_spans: list[tuple[int, int]] = field(default_factory=list)

    def open(self, *roles: str) -> None:
        for role in roles:
            if self.open_role != START:
                self.write(self.template.closing)
            self.write(self.template.opening.format(role=role))
            self.open_role = role
            self.roles.append(role)

    def say(self, text: str) -> None:
        if self.open_role == ASSISTANT and text:
            self.assistant_spans.append((self.size, self.size + len(text)))
        self.write(text)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.size += len(text)


def _render_part(part: dict, template: Template, costs: Costs) -> dict:
    """Repair and render one part as an output row. A part with no boundary states is a complete conversation."""
    turns = part["turns"]
    start_state = part["before"] or START
    paths = cheapest_paths(start_state, (costs.moves[turn["role"]] for turn in turns))
    end_state = part["after"] or costs.best_end(
        {state: cost for state, (cost, _) in paths.items()}
    )
    cost, repairs = paths[end_state]
    transcript = _Transcript(template, start_state)
    for turn, repair in zip(turns, repairs):
        if repair.merged:
            transcript.write(template.between_merged)
        else:
            transcript.open(*repair.inserted, repair.role)
        transcript.say(turn["text"])
    trailing_roles = ()
    if part["is_last"] in (True, None):
        trailing_roles = closing_roles(end_state)
        transcript.open(*trailing_roles)
        transcript.write(template.closing)
    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "text": "".join(transcript.pieces),
        "roles": transcript.roles,
        "assistant_spans": transcript.assistant_spans,
        "merges": sum(repair.merged for repair in repairs),
        "relabels": sum(
            turn["role"] != repair.role for turn, repair in zip(turns, repairs)
        ),
        "insertions": sum(len(repair.inserted) for repair in repairs)
        + len(trailing_roles),
        "cost": cost + costs.insertion * len(trailing_roles),
    }
