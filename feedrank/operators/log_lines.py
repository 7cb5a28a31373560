"""Parsing, quarantine and timestamp order checks for raw CSV log lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    isnull,
    last,
    left,
    length,
    lit,
    max_by,
    min_by,
    size,
    split,
    struct,
    substring_index,
    when,
)

from feedrank.functions.numbers import sum_columns
from feedrank.operators.ordering import with_previous
from feedrank.schemas import LOADED_LINES, LOG_LINES, QUARANTINED_LINES
from feedrank.sources.scratch import materialize

HEADER = "timestamp,user_id,post_id,action,target"
ACTIONS = ("view", "like")
POSITIVE_TARGETS = ("1", "1.0")
NEGATIVE_TARGETS = ("0", "0.0")
LINES_PER_CHUNK = 100_000

# Casts accept whitespace, signs and short forms, so each field's format is validated first.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_ID_PATTERN = r"\A[0-9]+\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the five typed log columns and a `verdict` to every line.

    The verdict is `valid`, `header`, or the first failed validation rule: `blank`,
    `field_count`, or the name of the first invalid field. One trailing carriage return is dropped;
    nothing else is trimmed or unquoted. Malformed input never raises an error.
    """
    line = coalesce("line", lit(""))
    content = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    tokenized = lines.withColumn("content", content).withColumn(
        "fields", split("content", ",")
    )
    timestamp, user_id, post_id, action, target = (get("fields", i) for i in range(5))
    typed = tokenized.withColumns(
        {
            "ts": _strict_cast(timestamp, _TIMESTAMP_PATTERN, "timestamp_ntz"),
            "user_id": _strict_cast(user_id, _ID_PATTERN, "long"),
            "post_id": _strict_cast(post_id, _ID_PATTERN, "long"),
            "action": action,
            "target": when(target.isin(*POSITIVE_TARGETS), 1).when(
                target.isin(*NEGATIVE_TARGETS), 0
            ),
        }
    )
    verdict = (
        when(col("content") == HEADER, "header")
        .when(col("content") == "", "blank")
        .when(size("fields") != 5, "field_count")
        .when(isnull("ts"), "timestamp")
        .when(isnull("user_id"), "user_id")
        .when(isnull("post_id"), "post_id")
        .when(~action.isin(*ACTIONS), "action")
        .when(isnull("target") & (target != ""), "target")
        .otherwise("valid")
    )
    # `explode` blocks predicate pushdown. A pushed-down filter would split and cast the line
    # again for every rule, which is many times slower.
    return typed.withColumn("verdict", explode(array(verdict))).drop(
        "content", "fields"
    )


def materialize_parsed_lines(lines: DataFrame) -> DataFrame:
    """Materialize `parse_lines` partitioned by verdict to avoid reparsing. Only malformed lines keep their text."""
    return materialize(
        parse_lines(lines).withColumn("line", when(_is_malformed(), col("line"))),
        "verdict",
    )


def loaded(parsed: DataFrame) -> DataFrame:
    """Return valid lines as typed log rows, each with its file and line number."""
    return parsed.filter(_is_valid()).select(*LOADED_LINES.names)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Return malformed lines verbatim, each with its rejection `reason`."""
    return (
        parsed.filter(_is_malformed())
        .select(*LOG_LINES.names, "verdict")
        .toDF(*QUARANTINED_LINES.names)
    )


def load_report(parsed: DataFrame) -> DataFrame:
    """Report each file's loaded, header and quarantined line counts, and the time range loaded."""
    valid_ts = when(_is_valid(), col("ts"))
    return parsed.groupBy("file_id").agg(
        count_if(_is_valid()).alias("loaded"),
        count_if(col("verdict") == "header").alias("headers"),
        count_if(_is_malformed()).alias("quarantined"),
        F.min(valid_ts).alias("first_ts"),
        F.max(valid_ts).alias("last_ts"),
    )


def merge_load_reports(reports: DataFrame) -> DataFrame:
    """Merge partial load reports into one row per file."""
    return reports.groupBy("file_id").agg(
        *sum_columns("loaded", "headers", "quarantined"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def check_time_order(
    lines: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Count timestamp decreases per file, and flag files that start before the previous file ends.

    Every line that starts with a valid timestamp and a comma is included. Order is checked within
    chunks and then across chunk boundaries, so a large file is spread across tasks.
    """
    chunk_end = when(col("timed_lines") > 0, struct("file_id", "last_ts"))
    chunks = with_previous(
        _chunk_summaries(lines, lines_per_chunk),
        ["file_id", "chunk"],
        chunk_end,
        "before",
    )
    is_descent = col("first_ts") < col("before.last_ts")
    is_same_file = col("file_id") == col("before.file_id")
    descents = F.sum("descents") + count_if(is_descent & is_same_file)
    first_descent = when(is_descent & is_same_file, col("first_line")).otherwise(
        col("first_descent")
    )
    return chunks.groupBy("file_id").agg(
        *sum_columns("timed_lines"),
        descents.alias("descents"),
        F.min(first_descent).alias("first_descent"),
        (descents == 0).alias("is_ordered"),
        (count_if(is_descent & ~is_same_file) > 0).alias("starts_early"),
    )


def _chunk_summaries(lines: DataFrame, lines_per_chunk: int) -> DataFrame:
    first_field = when(col("line").contains(","), substring_index("line", ",", 1))
    chunk_window = Window.partitionBy("file_id", "chunk").orderBy("line_no")
    previous_ts = last("ts", ignorenulls=True).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    timestamped_line_no = when(col("ts").isNotNull(), col("line_no"))
    return (
        lines.select(
            "file_id",
            "line_no",
            floor(col("line_no") / lines_per_chunk).alias("chunk"),
            _strict_cast(first_field, _TIMESTAMP_PATTERN, "timestamp_ntz").alias("ts"),
        )
        .withColumn("descent", when(col("ts") < previous_ts, col("line_no")))
        .groupBy("file_id", "chunk")
        .agg(
            count("ts").alias("timed_lines"),
            count("descent").alias("descents"),
            F.min("descent").alias("first_descent"),
            F.min(timestamped_line_no).alias("first_line"),
            min_by("ts", timestamped_line_no).alias("first_ts"),
            max_by("ts", timestamped_line_no).alias("last_ts"),
        )
    )


def _strict_cast(field: Column, pattern: str, data_type: str) -> Column:
    return when(field.rlike(pattern), field.try_cast(data_type))


def _is_valid() -> Column:
    return col("verdict") == "valid"


def _is_malformed() -> Column:
    return ~col("verdict").isin("valid", "header")
