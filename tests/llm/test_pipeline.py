"""Tests that run the pipeline stages in sequence and every job on empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feedrank.llm import jobs
from feedrank.sources.scratch import materialize
from tests.llm.corpus import read_parquet_rows, with_clashing_columns
from tests.support import records

JOBS = [
    corpus_pipeline.run,
    jobs.pack_documents,
    jobs.score_quality,
    jobs.deduplicate_passages,
    jobs.encode_and_decode,
    jobs.score_toxicity,
    jobs.nearest_vectors,
    jobs.similar_documents,
    jobs.format_conversations,
    jobs.extract_pages,
]


@pytest.fixture(scope="module")
def planted(medium_dir):
    """Return edge-case rows and copies of corpus texts, keyed by case name, with IDs above all existing IDs."""
    labels = {
        row["doc_id"]: (row["quality"], row["toxic"])
        for row in read_parquet_rows(medium_dir, "labels")
    }
    docs = [
        doc
        for doc in read_parquet_rows(medium_dir, "documents")
        if doc["lang"] == "en" and 2_000 < doc["n_chars"] < 4_000
    ]
    clean_words, other_words, *_ = (
        doc["text"].split() for doc in docs if labels.get(doc["doc_id"]) == (1, 0)
    )
    texts = {
        "toxic": next(
            doc["text"] for doc in docs if labels.get(doc["doc_id"]) == (1, 1)
        ),
        "junk": next(
            doc["text"] for doc in docs if labels.get(doc["doc_id"]) == (0, 0)
        ),
        "original": " ".join(clean_words[::-1]),
        "near copy": " ".join(clean_words[:2:-1]),
        "quoting": " ".join(other_words[::-1] + clean_words[100:20:-1]),
        "null": None,
        "empty": "",
    }
    return {
        name: {"doc_id": 10**12 + i, "text": text}
        for i, (name, text) in enumerate(texts.items())
    }


def test_each_stage_filters_or_transforms_expected_documents(
    spark, medium_dir, tmp_path, planted
):
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    extra_rows = [
        *planted.values(),
        planted["original"],
        {"doc_id": None, "text": planted["original"]["text"]},
    ]
    pq.write_table(
        pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
        tmp_path / "docs.parquet",
    )
    docs_df = with_clashing_columns(spark.read.parquet(str(tmp_path / "docs.parquet")))
    input_dtypes, outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, medium_dir))
        outputs[name] = records(docs_df)

    def get_dropped_cases(stage):
        return {
            name
            for name, doc in planted.items()
            if all(row["doc_id"] != doc["doc_id"] for row in outputs[stage])
        }

    assert get_dropped_cases("toxicity") == {"toxic"} and get_dropped_cases(
        "quality"
    ) == {"toxic", "junk"}
    assert (
        get_dropped_cases("near_duplicates")
        == get_dropped_cases("packing")
        == {"toxic", "junk", "near copy"}
    )
    deduped = {row["doc_id"]: row for row in outputs["substring_dedup"]}
    assert (
        len(deduped)
        == len(outputs["near_duplicates"])
        == sum(chunk["start"] == 0 for chunk in outputs["packing"])
    )
    quoting_doc = deduped[planted["quoting"]["doc_id"]]
    assert quoting_doc["text"].split() == planted["quoting"]["text"].split()[:-80]
    assert quoting_doc["n_chars"] == len(quoting_doc["text"])
    assert (
        deduped[planted["original"]["doc_id"]]["text"]
        == deduped[None]["text"]
        == planted["original"]["text"]
    )

    clean_ids = {
        row["doc_id"]
        for row in read_parquet_rows(medium_dir, "labels")
        if (row["quality"], row["toxic"]) == (1, 0)
    }
    assert len(clean_ids - {row["doc_id"] for row in outputs["quality"]}) <= 0.01 * len(
        clean_ids
    )


def test_empty_tables_give_empty_results(spark, small_dir, tmp_path, pool):
    for name in ("documents", "labels", "embeddings", "pages", "conversations"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert list(pool.map(lambda job: job(spark, str(tmp_path)).collect(), JOBS)) == [
        []
    ] * len(JOBS)
