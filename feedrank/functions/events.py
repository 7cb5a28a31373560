"""Column expressions for the actions and labels in the event log."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, try_divide


def is_view() -> Column:
    return col("action") == "view"


def is_like() -> Column:
    return col("action") == "like"


def is_labelled() -> Column:
    """Return whether the row has a label. All likes and a few views are unlabelled."""
    return col("target").isNotNull()


def is_positive() -> Column:
    """Return whether the row is a view followed almost immediately by a like. Never null."""
    return col("target").eqNullSafe(1)


def label_counts() -> list[Column]:
    """Return the `labelled_rows` and `positives` aggregate expressions."""
    return [
        count("target").alias("labelled_rows"),
        count_if(is_positive()).alias("positives"),
    ]


def like_rate() -> Column:
    """Return the fraction of labelled rows that are positive, or null if no rows are labelled."""
    return try_divide("positives", "labelled_rows")
