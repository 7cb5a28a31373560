import numpy as np
import pytest

from feedrank.ml.embedding import (
    MAX_TOKENS,
    EMBEDDING_DIM,
    OnnxEncoder,
    stand_in_encoder,
    with_text_embeddings,
)
from feedrank.plans.serving import embed_new_posts
from tests.odd_tables import TEXTS, make_edge_case_tables
from tests.support import create_df, collect_sorted_rows


def test_each_post_version_gets_truncated_text_embedding(spark, odd_dir):
    expected = [
        (
            update_id,
            post_id,
            *(
                [None] * 11
                if text is None
                else [len(text), *stand_in_encoder([text])[0, :10]]
            ),
        )
        for update_id, post_id, _, text, _ in sorted(
            set(make_edge_case_tables()["post_updates"])
        )
    ]
    assert collect_sorted_rows(embed_new_posts(spark, odd_dir)) == expected


def test_custom_encoder_receives_untruncated_texts(spark, odd_dir):
    embedded = embed_new_posts(
        spark, odd_dir, encoder=lambda texts: [[len(text)] * 12 for text in texts]
    )
    assert all(
        length == component
        for length, component in collect_sorted_rows(
            embedded.select("length", "embedding_9")
        )
    )


def test_embeddings_are_independent_of_batch_size(spark):
    posts = create_df(spark, list(enumerate(TEXTS)), "id int, text string").coalesce(1)
    unbatched, batched = (
        with_text_embeddings(posts, stand_in_encoder, batch_size)
        for batch_size in (1, 100)
    )
    assert collect_sorted_rows(unbatched) == collect_sorted_rows(batched)


def test_stand_in_encoder_ignores_case_and_outer_whitespace_but_not_words_or_order():
    vectors = stand_in_encoder(["red fox", "  RED Fox ", "fox red", "blue fox", ""])
    assert vectors.shape == (5, EMBEDDING_DIM) and np.isfinite(vectors).all()
    assert (vectors[0] == vectors[1]).all()
    assert len({tuple(vector[:10]) for vector in vectors}) == 4


def build_onnx_lookup_model(embedding_table):
    """Return a serialized ONNX model that looks up each token's hidden state in `embedding_table`."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_message(*fields):
        return b"".join(
            (
                encode_varint(field_number << 3) + encode_varint(value)
                if isinstance(value, int)
                else encode_varint(field_number << 3 | 2)
                + encode_varint(len(value))
                + value
            )
            for field_number, value in fields
        )

    def encode_value_info(name, element_type):
        return encode_message(
            (1, name), (2, encode_message((1, encode_message((1, element_type)))))
        )

    float32, int64 = 1, 7
    gather = encode_message(
        (1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    weights = encode_message(
        *[(1, dim) for dim in embedding_table.shape],
        (2, float32),
        (8, b"table"),
        (9, embedding_table.tobytes())
    )
    io_fields = (11, encode_value_info(b"input_ids", int64)), (
        12,
        encode_value_info(b"states", float32),
    )
    return encode_message(
        (1, 8),
        (7, encode_message((1, gather), (2, b"lookup"), (5, weights), *io_fields)),
        (8, encode_message((2, 17))),
    )


def test_onnx_encoder_returns_first_token_hidden_state(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "red": 1, "fox": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    embedding_table = np.arange(36, dtype=np.float32).reshape(3, 12)
    (tmp_path / "model.onnx").write_bytes(build_onnx_lookup_model(embedding_table))

    encoder = OnnxEncoder(
        str(tmp_path / "model.onnx"), str(tmp_path / "tokenizer.json")
    )
    texts = ["unknown", "red fox", "fox" + " red" * 2 * MAX_TOKENS]
    assert (encoder(texts) == embedding_table).all()
    embedded = with_text_embeddings(
        create_df(spark, list(enumerate(texts)), "id int, text string"), encoder
    )
    assert collect_sorted_rows(embedded.drop("text")) == [
        (i, *embedding_table[i, :10]) for i in range(3)
    ]
