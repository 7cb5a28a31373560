"""Small raw tables covering the edge cases and data quality issues that the jobs must handle.

All data is synthetic, including the malformed lines.
"""

import random
from datetime import datetime, timedelta

from feedrank.operators.log_lines import HEADER
from tests.support import at

MAX_LONG_ID = 2**63 - 1
BUSY_USER = 1
ONLY_LIKES = 2
LIKED_EVERYTHING = 3
INACTIVE = 4
LATE_USER = 5
DELETED_USER = 99
DELETED_POST, SELDOM_SHOWN = 999, 130

TEXTS = [
    None,
    "",
    "   ",
    "NULL",
    "\\N",
    '"',
    'He said "no", twice\\',
    "one\r\ntwo\rthree\n",
    "Red fox. Red hen! Blue jay? Last one.",
    "Red fox. Red hen! Blue jay? Last one.",
    "...three ends come first",
    "First\n\nsecond\n\n\n\nfourth",
    "Stop.\u00a0\n\nSecond. Third. Fourth",
    "cafe\u0301 café 🙂 Привет МИР snake_case it's well-known 3.5",
    " outer spaces ",
    "long " * 8_000,
]

MALFORMED_LINES = {
    None: "blank",
    "": "blank",
    "\r": "blank",
    " ": "field_count",
    "2024-03-10 02:30:00": "field_count",
    "2024-03-10 02:30:00,1,2,view": "field_count",
    "2024-03-10 02:30:00,1,2,view,0,": "field_count",
    "2024-02-30 10:00:00,1,2,view,0": "timestamp",
    "2024-03-10 24:00:00,1,2,view,0": "timestamp",
    "2024-03-10 10:00:60,1,2,view,0": "timestamp",
    "0000-03-10 10:00:00,1,2,view,0": "timestamp",
    "2024-3-10 10:00:00,1,2,view,0": "timestamp",
    "2024-03-10T10:00:00,1,2,view,0": "timestamp",
    "2024-03-10 10:00:00\n,x,y,z,9": "timestamp",
    "TIMESTAMP,user_id,post_id,action,target": "timestamp",
    "2024-03-10 10:00:00,9223372036854775808,2,view,0": "user_id",
    "2024-03-10 10:00:00,-1,2,view,0": "user_id",
    "2024-03-10 10:00:00,١,2,view,0": "user_id",
    '2024-03-10 10:00:00,"1",2,view,0': "user_id",
    "2024-03-10 10:00:00,1, 2,view,0": "post_id",
    "2024-03-10 10:00:00,1,,view,0": "post_id",
    "2024-03-10 10:00:00,1,2,VIEW,0": "action",
    "2024-03-10 10:00:00,1,2,view,2": "target",
    "2024-03-10 10:00:00,1,2,view,1.00": "target",
    "2024-03-10 10:00:00,1,2,view,0\r\r": "target",
}


def make_edge_case_tables():
    rng = random.Random(7)
    users, posts = _make_users(rng), _make_posts(rng)
    user_ids = [row[0] for row in users]
    post_ids = [row[0] for row in posts]
    return {
        "user_data": users,
        "post_text": posts,
        "post_vectors": _make_vectors(rng, post_ids),
        "feed_data": _make_feed(rng, user_ids, post_ids),
        "post_updates": _make_post_updates(),
        "rec_requests": _make_requests(rng, user_ids),
        "feed_export": _make_raw_lines(rng),
    }


def _make_users(rng):
    cities = [None, "", "0", "Oslo", "oslo", "Oslo ", 'Fort "A", B', "Омск"]
    users = [
        (
            user_id,
            rng.choice([0, 1, None]),
            rng.choice([None, 0, 17, 31, 62, 124]),
            rng.choice(["A", "B", None, ""]),
            rng.choice(cities),
            rng.choice([0, 2, 10, None]),
            rng.choice(["iOS", "Android", "android", None, "\uffee", "🙂"]),
            rng.choice(["ads", "organic", None]),
        )
        for user_id in [
            BUSY_USER,
            ONLY_LIKES,
            LIKED_EVERYTHING,
            INACTIVE,
            *range(10, 30),
            -8,
            MAX_LONG_ID,
        ]
    ]
    return [*users, (LATE_USER, 1, 40, "C", "Seen only late", 4, "web", "ads")]


def _make_posts(rng):
    topics = [None, "", "sport", "Sport", "sport ", "food", "food"]
    post_ids = [-3, MAX_LONG_ID, SELDOM_SHOWN, *range(100, 122)]
    return [
        (post_id, TEXTS[i % len(TEXTS)], rng.choice(topics))
        for i, post_id in enumerate(post_ids)
    ]


def _make_vectors(rng, post_ids):
    edge_case_vectors = [None, [], [0.5, -0.5], [float("nan"), None, *[0.25] * 10]]
    valid_vectors = [[rng.uniform(-1, 1) for _ in range(16)] for _ in post_ids]
    return list(zip([*post_ids[:-2], DELETED_POST], edge_case_vectors + valid_vectors))


def _make_feed(rng, user_ids, post_ids):
    viewers = [
        user for user in user_ids if user not in (ONLY_LIKES, INACTIVE, LATE_USER)
    ]
    shown_posts = [post for post in post_ids if post != SELDOM_SHOWN]
    rows = []
    for _ in range(500):
        user, post = rng.choice(
            [*viewers, DELETED_USER, *[BUSY_USER] * 12]
        ), rng.choice([*shown_posts, DELETED_POST])
        second, day = rng.randrange(24) * 600, rng.choice(
            [-40, -9, -1, 0, 0, 1, 2, 22, 23]
        )
        rows.append(
            (at(second, day), user, post, "view", rng.choice([0, 0, 0, 0, 1, None]))
        )
        if rng.random() < 0.3:
            delay = rng.choice([-1, 0, 1.75, 60, 60.000001, 3_600, 400_000])
            rows.append((at(second + delay, day), user, post, "like", None))
    rows += [
        (at(i, -9), LIKED_EVERYTHING, post, "view", 1)
        for i, post in enumerate(post_ids)
    ]
    rows += [(at(7_200, day), ONLY_LIKES, 100, "like", None) for day in (0, 0, 6, 60)]
    rows += [(at(i, 30), LATE_USER, 100 + i, "view", i % 2) for i in range(4)]
    rows += [(datetime.min + timedelta(hours=1), 11, 101, "view", 1)]
    rows += [(at(5), 10, 101, "share", 2), (at(5), 10, 101, "View", 1)]
    # Add enough duplicates of one row that the train/test split boundary falls among them.
    rows += [(at(20_000, 22), BUSY_USER, 100, "view", 0)] * 250
    rng.shuffle(rows)
    return rows


def _make_post_updates():
    return [
        (7, 100, at(10), "Edited. Twice", "food"),
        (7, 100, at(10), "Edited. Twice", "food"),
        (9, 100, at(5), "older, though its id is higher", "sport"),
        (3, 101, at(10), "loses the tie", "sport"),
        (4, 101, at(10), None, None),
        *[
            (20 + i, 200 + i, at(7_200.123456), text, text and text[:9])
            for i, text in enumerate(TEXTS)
        ],
    ]


def _make_requests(rng, user_ids):
    requester_ids = [*user_ids, None, DELETED_USER, *[BUSY_USER] * 10]
    limits = [None, None, -1, 0, 1, 3, 5_000, 2**31 - 1]
    timestamps = [
        None,
        *[
            at(second * 1_200, day)
            for second in range(12)
            for day in (-50, -9, 0, 1, 23, 90)
        ],
    ]
    rows = [
        (i, rng.choice(requester_ids), rng.choice(timestamps), rng.choice(limits))
        for i in range(90)
    ]
    rows += [
        (100, None, None, 3),
        (101, DELETED_USER, None, 3),
        (102, INACTIVE, at(), None),
    ]
    rows += [
        (103, LIKED_EVERYTHING, at(12, -9), 5_000),
        (104, LIKED_EVERYTHING, at(), 5),
    ]
    return rows + rows[:10]


def _make_raw_lines(rng):
    def make_valid_line(second):
        return f"{at(second)},{rng.choice([1, '007', MAX_LONG_ID])},100,view,{rng.choice(['0', '1.0', ''])}"

    files = {
        1: [
            HEADER,
            *[make_valid_line(i * 300) for i in range(40)],
            make_valid_line(11_700),
        ],
        2: [HEADER, "no time in this file"],
        4: [
            HEADER + "\r",
            *[make_valid_line(rng.randrange(9_000)) + "\r" for _ in range(30)],
            HEADER,
        ],
        9: [HEADER, *MALFORMED_LINES, f"{at(days=100)},1,2,like,"],
    }
    return [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
