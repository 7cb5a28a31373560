"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic and low-quality documents, removes near duplicates and repeated passages, and packs
the remaining text. Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing
the `documents` and `labels` tables. Every stage except the last preserves the columns of `docs`,
including any extra ones. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from feedrank.llm.batches import use_small_batches
from feedrank.llm.jaccard import drop_near_duplicates
from feedrank.llm.jobs import DECISION_SCORE, tokenize_and_pack, read_table
from feedrank.llm.passages import cut_repeated_passages
from feedrank.llm.quality import fit_quality_model
from feedrank.llm.toxicity import fit_toxicity_model
from feedrank.session import build_session
from feedrank.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as empty; without labels, all rows are kept."""
    model = fit_toxicity_model(docs, _read_labels(spark, sf_dir, "toxic"))
    return docs.filter(model.score("text") < DECISION_SCORE)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Keeps null and empty texts, and all rows if there are no labels."""
    model = fit_quality_model(docs, _read_labels(spark, sf_dir, "quality"))
    return docs.filter(model.score("text") >= DECISION_SCORE)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by Jaccard similarity (five-word shingles, threshold 0.8) and keep the lowest id of each.

    Rows with the same id belong to one cluster. Rows with a null id or no words are never treated as duplicates.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document. Keeps all rows and recomputes `n_chars`."""
    use_small_batches(spark)
    return cut_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into 1,024-token sequences and return their pieces. Null text yields only a separator."""
    use_small_batches(spark)
    return tokenize_and_pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("substring_dedup", cut_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _read_labels(spark: SparkSession, sf_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus of documents."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.out_dir)
