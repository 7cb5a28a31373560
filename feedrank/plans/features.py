"""Jobs that fit features on the training set of the time-based split or extract them from post text."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat

from feedrank.concurrency import parallel_map
from feedrank.ml.encoders import (
    MAX_ONE_HOT_SLOTS,
    OneHotEncoder,
    TargetEncoder,
    code_column,
    hot_column,
)
from feedrank.ml.features import Features, inputs_without
from feedrank.operators import profiling, words
from feedrank.operators.activity import point_in_time_statistics
from feedrank.operators.splitting import split_labelled
from feedrank.operators.training_rows import (
    Views,
    ViewSplit,
    class_balance,
    post_inputs,
)
from feedrank.schemas import (
    EMBEDDING_COLUMNS,
    ONE_HOT_COLUMNS,
    TARGET_ENCODED_COLUMNS,
    USER_STATISTICS,
)
from feedrank.sources.inputs import RawTables
from feedrank.sources.scratch import materialize, output_folder
from feedrank.sources.tables import save_table

_log = logging.getLogger(__name__)


def apply_user_features(
    spark: SparkSession, data_dir: str, without: Sequence[str] = ()
) -> DataFrame:
    """Fit user statistics on the training set and return null-filled features for both splits, in column name order.

    `without` lists features to exclude, for example `length` or `user_like_ratio`.
    """
    input_cols = inputs_without(*EMBEDDING_COLUMNS, *without)
    train, _, tagged = _split(RawTables(spark, data_dir))
    return (
        Features.fit(train, input_cols)
        .transform(tagged)
        .widened()
        .select(*tagged.log.columns, *sorted(input_cols))
    )


def backfill_point_in_time_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save every labelled row with user statistics computed from strictly earlier events.

    This prevents a row's own label and future data from leaking into training.
    """
    features = point_in_time_statistics(RawTables(spark, data_dir).feed)
    return save_table(
        features, output_folder(spark, out_dir) / "point_in_time_features"
    )


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target encode every city and topic in either split with a smoothed like rate fitted on the training set."""
    train, test, _ = _split(RawTables(spark, data_dir))
    aggregators = {"city": Views.per_user, "topic": Views.per_post}

    def encode_column(column: str) -> DataFrame:
        return (
            TargetEncoder(inputCols=[column])
            .fit(aggregators[column](train))
            .codes_with(aggregators[column](test))
        )

    city_encodings, topic_encodings = parallel_map(spark, encode_column, aggregators)
    return city_encodings.unionByName(topic_encodings)


def one_hot_encode(
    spark: SparkSession, data_dir: str, max_slots: int = MAX_ONE_HOT_SLOTS
) -> DataFrame:
    """Fit a one-hot encoder on the training set's low-cardinality profile columns and encode every user.

    No category is dropped; the job fails if there are more than `max_slots`.
    """
    train = _split(RawTables(spark, data_dir)).train
    encoder = OneHotEncoder(inputCols=list(ONE_HOT_COLUMNS), maxSlots=max_slots).fit(
        train.per_user()
    )
    return encoder.transform(train.users).select(
        "user_id", *map(hot_column, ONE_HOT_COLUMNS)
    )


def encode_train_test(
    spark: SparkSession, data_dir: str, max_slots: int = MAX_ONE_HOT_SLOTS
) -> DataFrame:
    """Fit statistics, target encodings and up to `max_slots` one-hot categories on train, then encode both splits."""
    train, _, tagged = _split(RawTables(spark, data_dir))
    input_cols = inputs_without(*EMBEDDING_COLUMNS)
    features = Features.fit(
        train, input_cols, TARGET_ENCODED_COLUMNS, ONE_HOT_COLUMNS, max_slots
    )
    encoded = features.transform(tagged).widened()
    return encoded.select(
        *tagged.log.columns,
        "age",
        "length",
        *USER_STATISTICS,
        *map(code_column, TARGET_ENCODED_COLUMNS),
        concat(*map(hot_column, ONE_HOT_COLUMNS)).alias("one_hot"),
    )


def choose_encoders(
    spark: SparkSession, data_dir: str, one_hot_below: int = 6
) -> DataFrame:
    """Choose one-hot or target encoding for each categorical column based on its cardinality in labelled rows."""
    raw = RawTables(spark, data_dir)
    categorical_cols = ("country", *ONE_HOT_COLUMNS, *TARGET_ENCODED_COLUMNS)
    user_topics = profiling.user_topic_counts(raw.feed, raw.users, raw.posts)
    return profiling.encoder_choice(user_topics, categorical_cols, one_hot_below)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows per class and compute the weights that balance the classes."""
    train = split_labelled(RawTables(spark, data_dir).feed).train
    return class_balance(train).withColumnRenamed("row_count", "train_rows")


def word_document_frequency(
    spark: SparkSession, data_dir: str, sentences: int | None = words.OPENING_SENTENCES
) -> DataFrame:
    """Compute each word's document frequency over the opening sentences of posts."""
    raw = RawTables(spark, data_dir)
    return words.document_frequency(
        words.current_words(raw.posts, raw.updates, sentences)
    )


def full_text_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's document frequency over the full text of posts."""
    return word_document_frequency(spark, data_dir, sentences=None)


def popular_word_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 10
) -> DataFrame:
    """Multi-hot encode each post's opening sentences over the most frequent words, and save the indexed vocabulary."""
    raw = RawTables(spark, data_dir)
    post_words = materialize(words.current_words(raw.posts, raw.updates))
    top_words = save_table(
        words.select_top_words(post_words, size),
        output_folder(spark, out_dir) / "popular_words",
    )
    vocabulary = [row.word for row in sorted(top_words.collect())]
    _log.info("Popular words by slot: %s", vocabulary)
    return words.word_flags(post_words, vocabulary)


def _split(raw: RawTables) -> ViewSplit:
    return Views.matching(raw.feed, raw.users, post_inputs(raw.posts)).split()
