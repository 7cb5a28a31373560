"""Chronological train/test splits of the event log."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from feedrank.functions.clock import hour_start
from feedrank.functions.events import is_labelled
from feedrank.operators.ordering import flag_first_n

# The log has no primary key, so the other columns break timestamp ties. Rows that still tie are exact duplicates.
LOG_ORDER = ("ts", "user_id", "post_id", "action", "target")
LABELLED_ORDER = ("ts", "user_id", "post_id", "target")
TEST_SHARE = 0.2


@dataclass(frozen=True)
class TimeSplit:
    """Older training rows and newer test rows, identified by the `split` column of `tagged`."""

    tagged: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.tagged.filter(col("split") == "train").drop("split")

    @property
    def test(self) -> DataFrame:
        return self.tagged.filter(col("split") == "test").drop("split")


def split_chronologically(
    df: DataFrame,
    test_share: float = TEST_SHARE,
    order_by: tuple[str, ...] = LOG_ORDER,
    stored: bool = False,
) -> TimeSplit:
    """Hold out exactly the latest `test_share` of the rows, rounded down, as the test set.

    Only the hour containing the cutoff is shuffled. Set `stored` to materialize both splits
    when they will be read multiple times.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share lies between 0 and 1, unlike {test_share}")
    test_fraction = Fraction(str(test_share))
    flagged = flag_first_n(
        df,
        order_by,
        hour_start(),
        lambda total_rows: total_rows - math.floor(total_rows * test_fraction),
        "split",
        stored,
    )
    return TimeSplit(
        flagged.withColumn("split", when(col("split"), "train").otherwise("test"))
    )


def split_labelled(
    df: DataFrame, test_share: float = TEST_SHARE, stored: bool = False
) -> TimeSplit:
    """Split the labelled rows chronologically into training and test sets."""
    return split_chronologically(
        df.filter(is_labelled()), test_share, LABELLED_ORDER, stored
    )
