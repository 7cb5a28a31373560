"""Baseline score for model evaluation: the product of the user's and the post's like rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, zeroifnull

from feedrank.concurrency import parallel_map
from feedrank.functions.clock import week_start
from feedrank.functions.events import is_labelled, label_counts
from feedrank.operators.joins import lookup_join
from feedrank.operators.splitting import TimeSplit
from feedrank.sources.scratch import materialize

# Rates are smoothed with a prior of one like in ten views. Unseen users and posts fall back to the prior.
PRIOR_LIKES = 1
PRIOR_VIEWS = 10

_SIDES = ("user", "post")


def score_test_rows(split: TimeSplit) -> DataFrame:
    """Score test rows from training counts, and flag whether each user and post appears in the training set."""
    histories = [
        split.train.groupBy(f"{side}_id").agg(struct(*label_counts()).alias(side))
        for side in _SIDES
    ]
    return _with_score(split.test, histories)


def score_weeks(feed: DataFrame) -> DataFrame:
    """Return labelled rows with their `week_start` and a `score` based on all earlier weeks.

    Running sums over weekly counts give the history of every week at once.
    """
    labelled = feed.filter(is_labelled()).withColumn("week_start", week_start())
    histories = []
    for side in _SIDES:
        keys = [f"{side}_id", "week_start"]
        window = Window.partitionBy(f"{side}_id").orderBy("week_start")
        prior_weeks = window.rowsBetween(Window.unboundedPreceding, -1)
        counts = struct(
            *[
                F.sum(name).over(prior_weeks).alias(name)
                for name in ("labelled_rows", "positives")
            ]
        )
        histories.append(
            labelled.groupBy(*keys)
            .agg(*label_counts())
            .select(*keys, counts.alias(side))
        )
    return _with_score(labelled, histories)


def _with_score(df: DataFrame, histories: list[DataFrame]) -> DataFrame:
    """Score `df` using the label counts in the `user` and `post` structs of `histories`."""
    joined = df
    for history in parallel_map(df.sparkSession, materialize, histories):
        joined = lookup_join(
            joined, history, history.drop(*_SIDES).columns, "left", probe=df
        )

    def multiply_smoothed_counts(count_col: str, prior: int) -> Column:
        user_count, post_count = (
            (zeroifnull(f"{side}.{count_col}") + prior).cast("double")
            for side in _SIDES
        )
        return user_count * post_count

    # Use a single division of whole numbers so that equal fractions produce identical scores.
    score = multiply_smoothed_counts(
        "positives", PRIOR_LIKES
    ) / multiply_smoothed_counts("labelled_rows", PRIOR_VIEWS)
    seen_flags = {
        f"{side}_seen": col(f"{side}.labelled_rows").isNotNull() for side in _SIDES
    }
    return joined.withColumns({"score": score, **seen_flags}).drop(*_SIDES)
