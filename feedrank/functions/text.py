"""Sentence splitting and word tokenization for post text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    split,
)

# A sentence ends at terminal punctuation plus any trailing Unicode whitespace, or at a blank line.
SENTENCE_END = r"(?U)[.!?]\s*|\n\n"
WORD = r"[\p{L}\p{N}_]+"


def opening(text: Column, num_sentences: int) -> Column:
    """Return the first `num_sentences` sentences, joined by spaces. Empty sentences count toward the limit."""
    return array_join(
        F.slice(split(text, SENTENCE_END, num_sentences + 1), 1, num_sentences), " "
    )


def distinct_words(text: Column) -> Column:
    """Return the distinct lowercased words in `text`, or an empty array if it is null."""
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD), 0)
    return array_distinct(words)
