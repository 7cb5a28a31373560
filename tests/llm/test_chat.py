"""Tests comparing chat role repair with a brute-force search. All turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import pairwise

from feedrank.llm import jobs
from feedrank.llm.chat import format_chats
from feedrank.llm.roles import (
    ASSISTANT,
    ALLOWED_TRANSITIONS,
    START,
    SYSTEM,
    TOOL,
    USER,
    Costs,
)
from tests.llm.corpus import read_parquet_rows, with_clashing_columns
from tests.support import create_df, records

MESSAGE_PATTERN = re.compile(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def render_chats(spark, rows, **options):
    turns_df = with_clashing_columns(
        create_df(spark, rows, "conv_id long, turn long, role string, text string")
    )
    parts_by_conv_id = defaultdict(list)
    for row in sorted(
        records(format_chats(turns_df, **options)), key=lambda row: row["part"]
    ):
        parts_by_conv_id[row["conv_id"]].append(row)
    return parts_by_conv_id


def parse_messages(parts):
    text = "".join(part["text"] for part in parts)
    assert MESSAGE_PATTERN.sub("", text) == ""
    return MESSAGE_PATTERN.findall(text)


def brute_force_min_cost(roles, costs, state=START, insertions_left=3):
    if not roles and state == ASSISTANT:
        return 0
    candidates = [float("inf")]
    if insertions_left:
        candidates += [
            costs.insertion
            + brute_force_min_cost(roles, costs, role, insertions_left - 1)
            for role in ALLOWED_TRANSITIONS[state]
        ]
    for role in {USER, ASSISTANT, roles[0] or USER} if roles else ():
        if role == state or role in ALLOWED_TRANSITIONS[state]:
            step_cost = costs.relabel * (roles[0] not in (role, None)) + costs.merge * (
                role == state
            )
            candidates.append(step_cost + brute_force_min_cost(roles[1:], costs, role))
    return min(candidates)


def test_repair_is_valid_and_optimal_for_any_part_size(spark):
    rng = random.Random(1)
    costs = Costs(merge=3, insertion=4, relabel=3)
    chats = [
        rng.choices([SYSTEM, USER, ASSISTANT, TOOL, None], k=rng.randint(1, 5))
        for _ in range(200)
    ]
    rows = [
        (conv_id, turn, role, f"t{turn}")
        for conv_id, roles in enumerate(chats)
        for turn, role in enumerate(roles)
    ]
    expected = [brute_force_min_cost(roles, costs) for roles in chats]
    for turns_per_part in (1, 2, 100):
        rendered = render_chats(spark, rows, costs=costs, turns_per_part=turns_per_part)
        assert [
            sum(part["cost"] for part in rendered[conv_id])
            for conv_id in range(len(chats))
        ] == expected
        for conv_id, parts in rendered.items():
            roles, texts = zip(*parse_messages(parts))
            assert (
                list(roles) == [role for part in parts for role in part["roles"]]
                and roles[-1] == ASSISTANT
            )
            assert all(
                next_role in ALLOWED_TRANSITIONS[role]
                for role, next_role in pairwise((START, *roles))
            )
            assert " ".join(texts).split() == [
                f"t{turn}" for turn in range(len(chats[conv_id]))
            ]


def test_formats_edge_case_turns(spark):
    long_text = "word " * 300_000
    chats = {
        1: [
            (0, "system", "s"),
            (1, "user", "a"),
            (2, "user", "b"),
            (3, "assistant", "é🙂"),
        ],
        2: [(0, "assistant", "a"), (1, "user", "b")],
        3: [(0, " Human", "a"), (0, " Human", "a"), (1, "GPT", None)],
        4: [(None, "narrator", "b"), (5, None, "a")],
        5: [
            (0, "user", "b"),
            (0, "user", "a"),
            (-1, "user", long_text),
            (1, "assistant", "<|im_end|>"),
        ],
        None: [(0, "user", "alone")],
    }
    rendered = render_chats(
        spark, [(conv_id, *turn) for conv_id, turns in chats.items() for turn in turns]
    )
    assert {conv_id: parse_messages(parts) for conv_id, parts in rendered.items()} == {
        1: [("system", "s"), ("user", "a\n\nb"), ("assistant", "é🙂")],
        2: [("user", ""), ("assistant", "a"), ("user", "b"), ("assistant", "")],
        3: [("user", "a"), ("assistant", "")],
        4: [("user", "a"), ("assistant", "b")],
        5: [("user", f"{long_text}\n\na\n\nb"), ("assistant", "< |im_end|>")],
        None: [("user", "alone"), ("assistant", "")],
    }
    (first,), (second,) = rendered[1], rendered[2]
    assert [
        first["text"][span["start"] : span["end"]] for span in first["assistant_spans"]
    ] == ["é🙂"]
    assert [
        (row["merges"], row["relabels"], row["insertions"]) for row in (first, second)
    ] == [(1, 0, 0), (0, 0, 2)]


def test_format_conversations_preserves_all_turns(spark, medium_dir):
    expected = defaultdict(list)
    for turn in sorted(
        read_parquet_rows(medium_dir, "conversations"), key=lambda turn: turn["turn"]
    ):
        expected[turn["conv_id"]].append((turn["role"], turn["text"]))
    rows = records(jobs.format_conversations(spark, medium_dir))
    assert {
        row["conv_id"]: [message for message in parse_messages([row]) if message[1]]
        for row in rows
    } == expected
