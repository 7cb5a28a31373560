import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from feedrank.operators.popularity import find_available_positions
from feedrank.operators.ranking import TileSize, _top_k_indices, rank_unliked_posts
from feedrank.plans import recommendations
from feedrank.schemas import LIKES
from tests.support import (
    create_df,
    collect_ranked_lists,
    run_duckdb_query,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def world():
    """Return synthetic users as (user_id, list size, segment) tuples, along with post IDs and likes."""
    rng = random.Random(3)
    users = [(user, rng.choice([0, 1, 5, 1_000]), user % 4) for user in range(60)]
    posts = [2**62 + post for post in range(40)]
    likes = {(rng.randrange(70), 2**62 + rng.randrange(50)) for _ in range(600)}
    return users, posts, likes | {(1, post) for post in posts}


def make_coarse_scorer():
    return (
        lambda users, posts: (
            users["user_id"].to_numpy()[:, None] + posts["post_id"].to_numpy()
        )
        % 7
        - 3.0
    )


def brute_force_rankings(users, get_candidates, likes):
    rankings = {}
    for user, list_size, segment in users:
        unliked = [
            post for post in get_candidates(segment) if (user, post) not in likes
        ]
        rankings[user] = sorted(unliked, key=lambda post: (-((user + post) % 7), post))[
            :list_size
        ]
    return {user: posts for user, posts in rankings.items() if posts}


@pytest.mark.parametrize("tile", [TileSize(), TileSize(users=7, posts=6)])
def test_rankings_match_brute_force_for_any_tile_size(spark, world, tile):
    users, posts, likes = world
    rankings = rank_unliked_posts(
        create_df(spark, users, "user_id long, wanted int, segment int"),
        create_df(spark, [(post,) for post in posts], "post_id long"),
        create_df(spark, [*likes, *likes], LIKES),
        make_coarse_scorer(),
        size=col("wanted"),
        tile=tile,
    )
    assert collect_ranked_lists(rankings, "user_id") == brute_force_rankings(
        users, lambda _: posts, likes
    )


@pytest.mark.parametrize("tile", [TileSize(), TileSize(users=4, posts=9)])
def test_candidates_are_restricted_to_user_segment(spark, world, tile):
    users, posts, likes = world
    posts_by_segment = {0: posts[:25], 1: posts[15:], 2: [], 3: posts[:1], 9: posts}
    rankings = rank_unliked_posts(
        create_df(spark, users, "user_id long, wanted int, segment int"),
        create_df(
            spark,
            [
                (post, segment)
                for segment in posts_by_segment
                for post in posts_by_segment[segment]
            ],
            "post_id long, segment int",
        ),
        create_df(spark, likes, LIKES),
        make_coarse_scorer(),
        size=col("wanted"),
        segment="segment",
        tile=tile,
    )
    assert collect_ranked_lists(rankings, "user_id") == brute_force_rankings(
        users, posts_by_segment.get, likes
    )


@settings(deadline=None, database=None)
@given(
    arrays(np.float64, (4, 9), elements=st.sampled_from([-np.inf, -1.0, 0.0, 0.5])),
    st.integers(1, 9),
)
def test_top_k_indices_match_stable_sort(scores, size):
    rows, columns = _top_k_indices(scores, np.full(len(scores), size))
    assert list(zip(rows, columns)) == [
        (row, column)
        for row in range(len(scores))
        for column in np.argsort(-scores[row], kind="stable")[:size]
        if np.isfinite(scores[row, column])
    ]


def test_job_accepts_custom_scorer_and_list_size(spark, odd_dir):
    def score_by_length(users, posts):
        return np.tile(posts["length"].fillna(0), (len(users), 1))

    expected_sql = """
        SELECT user_id, post_id,
               row_number() OVER (PARTITION BY user_id ORDER BY coalesce(length(text), 0) DESC, post_id) AS rank
        FROM (FROM user_data, post_text) SEMI JOIN feed_data USING (user_id)
        ANTI JOIN (FROM feed_data WHERE target = 1) USING (user_id, post_id) QUALIFY rank <= 3
    """
    rankings = recommendations.recommend_fixed_scorer(
        spark, odd_dir, score_by_length, size=3
    )
    assert collect_ranked_lists(rankings, "user_id", "id") == collect_ranked_lists(
        run_duckdb_query(odd_dir, expected_sql), "user_id"
    )


def test_nan_scores_raise_error(spark, odd_dir):
    rankings = recommendations.recommend_fixed_scorer(
        spark, odd_dir, lambda users, posts: np.full((len(users), len(posts)), np.nan)
    )
    with pytest.raises(PythonException, match="one finite score per user and post"):
        rankings.collect()


def test_available_positions_skip_every_combination_of_excluded_positions(spark):
    positions = range(1, 7)
    excluded = {
        mask: [position for position in positions if mask >> (position - 1) & 1]
        for mask in range(64)
    }
    cases = [(mask, size) for mask in excluded for size in (0, 1, 3, 9)]
    available = find_available_positions(
        create_df(
            spark,
            [(*case, case[1]) for case in cases],
            "mask int, size int, list_size int",
        ),
        create_df(
            spark,
            [
                (mask, size, position)
                for mask, size in [*cases, (1, -1)]
                for position in excluded[mask]
            ],
            "mask int, size int, place long",
        ),
        ["mask", "size"],
        len(positions),
    )
    assert collect_sorted_rows(available) == [
        (mask, size, rank, position)
        for mask, size in cases
        for rank, position in enumerate(
            [position for position in positions if position not in excluded[mask]][
                :size
            ],
            1,
        )
    ]
