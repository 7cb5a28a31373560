"""Schema definitions for the raw inputs and the serving tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
WALL_CLOCK = TimestampNTZType()

USER_STATISTICS = ("user_avg_actions_per_day", "user_target_ratio", "user_like_ratio")
EMBEDDING_COLUMNS = tuple(f"embedding_{i}" for i in range(10))
ONE_HOT_COLUMNS = ("gender", "exp_group", "os", "source")
TARGET_ENCODED_COLUMNS = ("city", "topic")


def schema_of(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases` followed by `columns`."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


FEED = schema_of(ts=WALL_CLOCK, user_id=LONG, post_id=LONG, action=STRING, target=INT)
USERS = schema_of(
    user_id=LONG,
    gender=INT,
    age=INT,
    country=STRING,
    city=STRING,
    exp_group=INT,
    os=STRING,
    source=STRING,
)
POSTS = schema_of(post_id=LONG, text=STRING, topic=STRING)
POST_VECTORS = schema_of(post_id=LONG, embedding=ArrayType(FLOAT))
POST_UPDATES = schema_of(
    update_id=LONG, post_id=LONG, updated_at=WALL_CLOCK, text=STRING, topic=STRING
)
REQUESTS = schema_of(
    request_id=LONG, user_id=LONG, request_time=WALL_CLOCK, post_limit=INT
)
LOG_LINES = schema_of(file_id=LONG, line_no=LONG, line=STRING)

LOADED_LINES = schema_of(schema_of(file_id=LONG, line_no=LONG), FEED)
QUARANTINED_LINES = schema_of(LOG_LINES, reason=STRING)

LIKES = schema_of(user_id=LONG, post_id=LONG)
USER_FEATURES = schema_of(
    StructType([field for field in USERS if field.name != "country"]),
    **dict.fromkeys(USER_STATISTICS, DOUBLE),
)
POST_FEATURES = schema_of(POSTS, length=INT)
TRAINING_SET = schema_of(FEED, USERS[1:], POSTS[1:])


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_schema(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise `SchemaError` unless `df` has every column of `schema` with the right type; extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"Table {table_name}: {'; '.join(errors)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order and cast them to the declared types."""
    return df.select(
        *[col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )
