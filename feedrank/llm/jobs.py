"""Jobs that run each operator on a full corpus table with production parameters.

`data_dir` contains one Parquet file or directory `<name>.parquet` per table: `documents` (`doc_id`, `text`),
`labels` (`doc_id`, `quality`, `toxic`), `embeddings` (`vec_id`, `embedding`), `pages` (`page_id`, `url`,
`html`) and `conversations` (`conv_id`, `turn`, `role`, `text`).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
)

from feedrank.llm import bpe
from feedrank.llm.batches import use_small_batches
from feedrank.llm.chat import format_chats
from feedrank.llm.jaccard import jaccard_classes
from feedrank.llm.main_text import extract_main_text
from feedrank.llm.packing import pack_sequences
from feedrank.llm.passages import cut_repeated_passages
from feedrank.llm.quality import fit_quality_model
from feedrank.llm.search import quantize, top_k
from feedrank.llm.toxicity import fit_toxicity_model
from feedrank.llm.vocabulary import ID_TYPE, Vocabulary

SEPARATOR_ID = 0
DECISION_SCORE = 0.5

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and configure the session to use small batches for long texts."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(tokenizer_file: str | None = None) -> Vocabulary:
    """Load the vocabulary from `tokenizer_file`, defaulting to the byte-level BPE file in `$TOKENIZER_DIR`."""
    return Vocabulary.from_file(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def tokenize_and_pack(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 1024
) -> DataFrame:
    """Tokenize each text, append `SEPARATOR_ID` and pack into sequences. A null text yields only the separator."""
    encoder = bpe.build_encoder(docs, load_vocabulary(tokenizer_file))
    token_ids = concat(
        encoder.encode("text"), lit(SEPARATOR_ID.to_bytes(ID_TYPE.itemsize, "little"))
    )
    chunks = pack_sequences(docs.select("doc_id", token_ids.alias("ids")), capacity)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token training sequences, returning one row per document chunk."""
    return tokenize_and_pack(read_table(spark, data_dir, "documents"), tokenizer_file)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels from training."""
    return _fit_and_score(
        spark, data_dir, fit_quality_model, "quality", _fold_id(3) == 1
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    return _fit_and_score(
        spark, data_dir, fit_toxicity_model, "toxic", _fold_id(5) == 0
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report the removed spans and character count."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_chars = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return cut_repeated_passages(docs, spans="removed_spans").withColumn(
        "removed_chars", removed_chars
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = load_vocabulary(tokenizer_file)
    encoded = docs.select(
        "doc_id", bpe.build_encoder(docs, vocabulary).encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth vector by quantized inner product, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("weights")
    )
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_classes(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a valid role order."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _fit_and_score(
    spark: SparkSession, data_dir: str, fit_model, label_col: str, held_out: Column
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    scores = docs.select(
        "doc_id", held_out, fit_model(docs, labels).score("text").alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= DECISION_SCORE).cast("int"))
