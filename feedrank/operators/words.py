"""Tokenize the opening sentences of posts and build features from the most frequent words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    desc,
    explode,
    row_number,
)

from feedrank.functions.text import distinct_words, opening
from feedrank.operators.posts import get_latest_versions

OPENING_SENTENCES = 3


def current_words(
    posts: DataFrame, updates: DataFrame, max_sentences: int | None = OPENING_SENTENCES
) -> DataFrame:
    """Return `post_id` and the distinct `words` in the first `max_sentences` sentences of each post's latest version.

    Pass `None` to use the full text. Text is truncated first so that unused sentences are not shuffled.
    """
    if max_sentences is not None:
        posts, updates = (
            df.withColumn("text", opening(col("text"), max_sentences))
            for df in (posts, updates)
        )
    return get_latest_versions(posts, updates).select(
        "post_id", distinct_words(col("text")).alias("words")
    )


def document_frequency(post_words: DataFrame) -> DataFrame:
    """Count the `posts` that contain each `word`."""
    return (
        post_words.select(explode("words").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("posts"))
    )


def select_top_words(post_words: DataFrame, vocab_size: int) -> DataFrame:
    """Return the top `vocab_size` words by document frequency, with a zero-based `slot`. Break ties by code point."""
    sort_order = [desc("posts"), "word"]
    top_words = document_frequency(post_words).orderBy(*sort_order).limit(vocab_size)
    return top_words.select(
        (row_number().over(Window.orderBy(*sort_order)) - 1).alias("slot"), "*"
    )


def word_flags(post_words: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Multi-hot encode each post as `flags`: 1 for each `vocabulary` word it contains, 0 otherwise."""
    flags = array(*[array_contains("words", word) for word in vocabulary]).cast(
        "array<int>"
    )
    return post_words.select("post_id", flags.alias("flags"))
