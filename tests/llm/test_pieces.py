"""BPE encoding matches SentencePiece without dropout, varies with dropout, and round-trips."""

import os
import random

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shortlist.llm import queries
from shortlist.llm.merge_agenda import keyed_hash
from shortlist.llm.piece_vocabulary import (
    DEFAULT_MODEL,
    TOKENIZER_DIR_ENV_VAR,
    load_vocabulary,
)
from shortlist.llm.pieces import decode_pieces, encode_and_verify, encode_pieces
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    preserves_conflicting_columns,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  Hello   world \t\n\n",
    "for (;;) {\r\n    x();\r\n}",
    "<s> </s> <unk> <0x41>",
    "ﬁ① é e\u0301 😀 \U0010ffff \x00 \u07ff 日本語のテキスト",
    " " * 500 + "a",
    "the" * 400,
    "=" * 131,
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def processor():
    path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def encode_texts(spark, vocabulary, texts, partitions=3, **options):
    docs_df = create_documents_df(spark, list(enumerate(texts)), partitions)
    rows = sorted(
        decode_pieces(
            encode_pieces(docs_df, vocabulary, **options), vocabulary
        ).collect()
    )
    assert [row.decoded for row in rows] == texts
    return [row.token_ids for row in rows]


def brute_force_encode(processor, text, hash_key, dropout):
    """Encode with BPE-dropout, rescanning the whole text for merge candidates at every step."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    skipped_merges = set()
    while True:
        candidates = []
        for index, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            if (piece_id := processor.piece_to_id(left + right)) and (
                offset,
                piece_id,
            ) not in skipped_merges:
                candidates.append(
                    (-processor.get_score(piece_id), offset, piece_id, index)
                )
        if not candidates:
            return [processor.piece_to_id(piece) for _, piece in symbols]
        _, offset, piece_id, index = min(candidates)
        if keyed_hash(hash_key + offset, piece_id) < dropout * 2**32:
            skipped_merges.add((offset, piece_id))
        else:
            symbols[index : index + 2] = [(offset, processor.id_to_piece(piece_id))]


def test_token_ids_match_sentencepiece_without_dropout(
    spark, vocabulary, processor, small_dir
):
    texts = [
        row.text for row in queries.read_table(spark, small_dir, "documents").collect()
    ]
    texts += [*EDGE_CASE_TEXTS, "  ".join(texts) * 2, "ab" * 140_000]
    assert encode_texts(spark, vocabulary, texts, dropout=0.0) == processor.encode(
        texts
    )


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_skips_merges_selected_by_hash(spark, vocabulary, processor, dropout):
    texts = [
        "internationalization is    long",
        "understanding" * 15,
        prose(random.Random(1), 40),
    ]
    key_expr = F.xxhash64(F.lit(7), "id")
    keys = [row[0] for row in spark.range(len(texts)).select(key_expr).collect()]
    expected = [
        brute_force_encode(processor, text, key, dropout)
        for text, key in zip(texts, keys)
    ]
    assert encode_texts(spark, vocabulary, texts, dropout=dropout, seed=7) == expected


def test_segmentations_vary_with_seed_and_row_but_not_with_partitioning(
    spark, vocabulary
):
    texts = ["The same unremarkable sentence appears everywhere. " * 5] * 6
    baseline = encode_texts(spark, vocabulary, texts)
    assert baseline == encode_texts(spark, vocabulary, texts, partitions=1)
    assert (
        len({*map(tuple, baseline + encode_texts(spark, vocabulary, texts, seed=1))})
        == 12
    )


@given(st.lists(st.text(max_size=40), min_size=30, max_size=60))
def test_arbitrary_text_round_trips(spark, vocabulary, texts):
    encode_texts(spark, vocabulary, texts, partitions=1, dropout=0.3)


def test_sentencepiece_decodes_ids_encoded_with_dropout(spark, vocabulary, processor):
    texts = [*EDGE_CASE_TEXTS, "a▁b ▁", "▁"]
    assert [
        processor.decode(ids) for ids in encode_texts(spark, vocabulary, texts)
    ] == texts


def test_handles_nulls_duplicates_and_conflicting_columns(spark, vocabulary):
    rows = [(1, None), (2, ""), (None, "repeated words"), (None, "repeated words")]
    result_df = encode_pieces(
        with_conflicting_columns(create_documents_df(spark, rows), "token_ids"),
        vocabulary,
    )
    ids = [row.token_ids for row in result_df.orderBy("doc_id").collect()]
    assert (
        ids[0] == ids[1] != []
        and ids[2:] == [None, []]
        and preserves_conflicting_columns(result_df)
    )
    assert encode_texts(spark, vocabulary, []) == [] and encode_texts(
        spark, vocabulary, [None]
    ) == [None]


def test_invalid_utf8_is_encoded_but_fails_round_trip(spark, vocabulary):
    # The malformed text is synthetic test data.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    result = encode_and_verify(docs_df, vocabulary).first()
    assert (result.decoded, result.round_trip) == ("a\ufffdb", False)


def test_decoding_ignores_invalid_and_control_token_ids(spark, vocabulary, processor):
    lead_byte_id = processor.piece_to_id("<0xC3>")
    ids = [1, *processor.encode("ok"), None, -1, 10**6, lead_byte_id, 2]
    tokens_df = create_df(spark, [(ids,)], "token_ids array<int>")
    assert decode_pieces(tokens_df, vocabulary).first().decoded == "ok\ufffd"


def test_query_encodes_once_and_round_trips(spark, small_dir):
    result_df = queries.piece_round_trip(spark, small_dir)
    assert get_physical_plan(result_df).count("encode(") == 1
    assert [row.round_trip for row in result_df.collect()] == [True] * 200
