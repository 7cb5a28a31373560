import math

import pytest
from pyspark.ml import PipelineModel

from feedrank.ml import encoders
from feedrank.ml.encoders import OneHotEncoder, TargetEncoder
from feedrank.ml.features import MODEL_INPUTS, Features, inputs_without
from feedrank.plans import features, features_sql
from feedrank.plans.training import load_labelled_views
from feedrank.schemas import ONE_HOT_COLUMNS, TARGET_ENCODED_COLUMNS, USER_STATISTICS
from feedrank.sources.inputs import RawTables
from feedrank.sources.publishing import Warehouse
from tests.support import (
    assert_same_rows,
    create_df,
    run_duckdb_query,
    collect_sorted_rows,
)

COUNTS_SCHEMA = "city string, labelled_rows long, positives long"


def test_target_encoder_smooths_towards_prior(spark):
    train = create_df(
        spark, [("x", 3, 1), ("x", 4, 3), ("once", 1, 1), (None, 2, 0)], COUNTS_SCHEMA
    )
    cities = create_df(spark, [("x",), ("once",), ("unseen",), (None,)], "city string")
    encoded = TargetEncoder(inputCols=["city"]).fit(train).transform(cities)
    expected = {"x": 0.571252, "once": 0.5, "unseen": 0.5, None: 0.5 / (1 + math.e)}
    assert dict(collect_sorted_rows(encoded)) == pytest.approx(expected, abs=1e-6)


def test_target_encoder_weights_category_and_prior_equally_at_midpoint(spark):
    train = create_df(spark, [("a", 20, 20), ("b", 20, 0)], COUNTS_SCHEMA)
    model = TargetEncoder(inputCols=["city"], midpoint=20, smoothing=10).fit(train)
    assert collect_sorted_rows(model.transform(train).select("city", "city_code")) == [
        ("a", 0.75),
        ("b", 0.25),
    ]


def test_one_hot_sorts_categories_nulls_first_and_encodes_unseen_as_zeros(spark):
    model = OneHotEncoder(inputCols=["n"]).fit(
        create_df(spark, [(10,), (2,), (None,), (2,)], "n int")
    )
    encoded = model.transform(create_df(spark, [(None,), (2,), (7,), (10,)], "n int"))
    assert collect_sorted_rows(encoded) == [
        (None, [1, 0, 0]),
        (2, [0, 1, 0]),
        (7, [0, 0, 0]),
        (10, [0, 0, 1]),
    ]


def test_one_hot_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="use TargetEncoder"):
        OneHotEncoder(inputCols=["id"]).fit(spark.range(encoders.MAX_ONE_HOT_SLOTS + 1))


def test_fitted_pipeline_save_load_round_trip(spark, odd_dir, folder):
    views = load_labelled_views(RawTables(spark, odd_dir))
    model = Features.fit(
        views, MODEL_INPUTS, TARGET_ENCODED_COLUMNS, ONE_HOT_COLUMNS
    ).users
    model.save(folder.path)
    assert_same_rows(
        PipelineModel.load(folder.path).transform(views.users),
        model.transform(views.users),
    )


@pytest.mark.parametrize("without", [("length", "user_like_ratio"), USER_STATISTICS])
def test_input_features_can_be_excluded(spark, odd_dir, without):
    expected = run_duckdb_query(odd_dir, features_sql.APPLY_USER_FEATURES).drop_columns(
        list(without)
    )
    assert_same_rows(features.apply_user_features(spark, odd_dir, without), expected)


def test_unknown_input_feature_is_rejected():
    with pytest.raises(ValueError, match="lenght"):
        inputs_without("lenght")


def test_popular_words_are_indexed_by_descending_document_frequency(
    spark, odd_dir, folder
):
    features.popular_word_flags(spark, odd_dir, folder.path, size=4)
    counts = collect_sorted_rows(
        run_duckdb_query(odd_dir, features_sql.WORD_DOCUMENT_FREQUENCY)
    )
    expected = [
        (index, *row)
        for index, row in enumerate(sorted(counts, key=lambda row: -row[1])[:4])
    ]
    assert collect_sorted_rows(Warehouse(folder).read("popular_words")) == expected
