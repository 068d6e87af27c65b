import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import sentencepiece

from bootroom.llm import batches, piece_model
from bootroom.llm.piece_encoding import decode_pieces, encode_pieces
from bootroom.llm.piece_model import DEFAULT_MODEL, PieceModel
from bootroom.llm.queries import piece_round_trips, token_counts
from bootroom.llm.token_counts import count_tokens, find_single_token_strings
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_clashing_columns,
)
from tests.support import make_df, get_executed_plan, collect_sorted_rows

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)

FRAGMENTS = [
    *"  ▁\n\r\t.,1éß中😀ﬁ①Ａ\u0301\u00a0\u3000\u200b\x01\u00a8ｶﾞe",
    "the",
    "Word",
    "    ",
    "</s>",
    "ing",
]


def field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    size, varint_prefix = len(payload), b""
    while size > 127:
        size, varint_prefix = size >> 7, varint_prefix + bytes([size & 127 | 128])
    return bytes([field_number << 3 | 2]) + varint_prefix + bytes([size]) + payload


@pytest.fixture(scope="module", params=["as_given", "mapped", "mapped_and_squeezed"])
def model_path(request, tmp_path_factory):
    """Return the path to the default model, or to a copy that uses SentencePiece's bundled NFKC character map."""
    if request.param == "as_given":
        return str(MODEL_PATH)
    charsmap = next(
        Path(sentencepiece.__file__).with_name("package_data").glob("nmt_nfkc.*")
    ).read_bytes()
    remove_extra_whitespaces = bytes([4 << 3, request.param == "mapped_and_squeezed"])
    path = tmp_path_factory.mktemp("models") / "normalising.model"
    path.write_bytes(
        MODEL_PATH.read_bytes()
        + field(3, field(2, charsmap) + remove_extra_whitespaces)
    )
    return str(path)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1500)
    ]
    return [*EDGE_CASE_TEXTS, *random_texts, "".join(rng.choices(FRAGMENTS, k=150_000))]


def test_ids_and_decoded_texts_match_sentencepiece(
    spark, model_path, texts, monkeypatch
):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 2048)
    monkeypatch.setattr(piece_model, "_MEMO_BYTES", 50_000)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    encoded = collect_by_id(
        encode_pieces(documents(spark, texts), model_path, with_decoded=True)
    )
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_bos=True, add_eos=True)
        row = encoded[doc_id]
        assert (row.ids, row.packed_ids, row.decoded) == (
            ids,
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids),
        )


def test_token_counts_match_sentencepiece(spark, model_path, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected = [
        (i, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for i, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            count_tokens(documents(spark, texts), model_path),
            "doc_id",
            "n_bytes",
            "n_tokens",
        )
        == expected
    )


def test_spans_match_sentencepiece(spark, model_path, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    encoded = collect_by_id(
        encode_pieces(documents(spark, texts), model_path, mark_ends=False)
    )
    for doc_id, text in enumerate(texts):
        expected = tokenizer.encode_as_offset_mapping((text or "").encode())["offsets"]
        assert list(zip(encoded[doc_id].begins, encoded[doc_id].ends)) == list(
            map(tuple, expected)
        ), repr(text)


def test_spans_are_byte_offsets_into_original_text(spark):
    row = encode_pieces(documents(spark, ["Hello é\U0001f9ff▁world"])).first()
    source = "Hello é\U0001f9ff▁world".encode()
    spans = [source[begin:end].decode() for begin, end in zip(row.begins, row.ends)]
    assert spans == ["", "Hello", " é", "", "", "", "\U0001f9ff", "▁world", ""]
    assert row.begins[-1] == len(source)


def test_fast_path_applies_only_to_verified_single_token_strings(spark):
    single_token_strings = set(find_single_token_strings(PieceModel()).to_pylist())
    assert b" the" in single_token_strings and not single_token_strings & {
        b"<s>",
        b"</s>",
        b"<unk>",
        b"<0x0A>",
    }
    counts = count_tokens(make_df(spark, DOCS_SCHEMA, [(1, "the cat xqzzkv")]))
    assert collect_sorted_rows(counts, "n_pre_tokens", "n_whole_tokens") == [(3, 2)]
    assert "Exchange" not in get_executed_plan(counts)


def test_decode_round_trips_and_returns_null_for_invalid_ids(spark):
    texts = [text for text in EDGE_CASE_TEXTS if text is not None and "▁" not in text]
    assert collect_sorted_rows(
        decode_pieces(encode_pieces(documents(spark, texts)))
    ) == list(enumerate(texts))
    edge_case_ids = make_df(
        spark,
        "doc_id BIGINT, ids ARRAY<INT>",
        [(0, None), (1, [5, None]), (2, [-1]), (3, [32000]), (4, [])],
    )
    assert collect_sorted_rows(decode_pieces(edge_case_ids)) == [
        (0, None),
        (1, None),
        (2, None),
        (3, None),
        (4, ""),
    ]


@pytest.mark.parametrize("operator", [count_tokens, encode_pieces])
def test_handles_edge_case_inputs(spark, operator):
    docs = with_clashing_columns(
        make_df(spark, DOCS_SCHEMA, [(None, "a"), (1, "b"), (1, "b")]),
        "ids",
        "n_tokens",
    )
    assert collect_sorted_rows(operator(docs), "doc_id") == [(None,), (1,), (1,)]
    assert operator(docs.limit(0)).isEmpty()
    invalid_utf8_result = operator(
        spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    )
    assert (
        invalid_utf8_result.collect()
        == operator(make_df(spark, DOCS_SCHEMA, [(1, "a\ufffd")])).collect()
    )


def test_rejects_non_bpe_model(tmp_path):
    (tmp_path / "unigram.model").write_bytes(
        MODEL_PATH.read_bytes() + field(2, bytes([3 << 3, 1]))
    )
    with pytest.raises(ValueError, match="BPE"):
        PieceModel(str(tmp_path / "unigram.model"))


def test_matches_sentencepiece_on_sample_corpus(spark, data_dir):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(MODEL_PATH))
    round_trips = collect_by_id(piece_round_trips(spark, data_dir))
    counts = collect_by_id(token_counts(spark, data_dir))
    for doc_id, text in collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    ):
        ids = tokenizer.encode(text, add_bos=True, add_eos=True)
        hash_inputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids).encode(),
        )
        assert round_trips[doc_id][1:] == (
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
        )
        assert counts[doc_id][1:4] == (
            len(text.encode()),
            len(ids) - 2,
            len(ids) - 2 > 4096,
        )
