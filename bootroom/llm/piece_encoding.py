"""Encode text with SentencePiece, tracking each piece's source byte offsets, and decode ids back to text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor

from bootroom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    to_binary,
    to_lists,
)
from bootroom.llm.batches import Columns, select_id_and_text, map_chunks, map_partitions
from bootroom.llm.piece_model import PieceModel, id_counts, split_pre_tokens

_ENCODED_SCHEMA = "doc_id BIGINT, ids ARRAY<INT>, packed_ids BINARY, begins ARRAY<INT>, ends ARRAY<INT>"


def _piece_ids(
    model: PieceModel, normalised: tuple[bytes, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened piece ids of normalised texts and the offsets that delimit each text."""
    pre_tokens = split_pre_tokens(normalised)
    encoded = model.merge_remembering(pre_tokens.spellings().tolist())
    counts = id_counts(encoded)
    lengths = counts[pre_tokens.codes]
    indices = concat_ranges(lengths_to_offsets(counts)[pre_tokens.codes], lengths)
    return (
        np.frombuffer(b"".join(encoded), np.int32)[indices],
        lengths_to_offsets(lengths)[pre_tokens.bounds],
    )


def _encode(model: PieceModel, texts: list[bytes], mark_ends: bool) -> Columns:
    normalised, source_offsets = zip(*map(model.normalise, texts))
    ids, row_offsets = _piece_ids(model, normalised)
    # Pieces cover the normalised text without gaps or overlaps, and each text has one extra offset for its end.
    source_offsets = np.concatenate(source_offsets)
    widths = model.widths[ids]
    end_indices = widths.cumsum() + row_indices(row_offsets)
    begins = source_offsets[end_indices - widths]
    ends = source_offsets[end_indices]
    if mark_ends:
        insert_at = np.repeat(row_offsets, 2)[1:-1]
        bos_eos_offsets = [offset for text in texts for offset in (0, len(text))]
        ids = np.insert(ids, insert_at, [model.begin_id, model.end_id] * len(texts))
        begins = np.insert(begins, insert_at, bos_eos_offsets)
        ends = np.insert(ends, insert_at, bos_eos_offsets)
        row_offsets = row_offsets + 2 * np.arange(len(row_offsets))
    return {
        "ids": to_lists(ids, row_offsets),
        "packed_ids": to_binary(ids.astype("<u4"), row_offsets),
        "begins": to_lists(begins, row_offsets),
        "ends": to_lists(ends, row_offsets),
    }


def _decode(decoder: SentencePieceProcessor, id_lists: pa.Array) -> list[str | None]:
    vocab_size = decoder.get_piece_size()

    def decode_row(row):
        if not row.is_valid or row.values.null_count:
            return None
        ids = row.values.to_numpy()
        if not len(ids):
            return ""
        return (
            decoder.decode(ids.tolist())
            if 0 <= ids.min() and ids.max() < vocab_size
            else None
        )

    return list(map(decode_row, id_lists))


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    mark_ends: bool = True,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each row of ``docs(doc_id, text)`` as the sentencepiece library does, without a shuffle.

    Returns ``doc_id``, ``ids``, ``packed_ids`` (the ids as little-endian unsigned 32-bit integers),
    ``begins`` and ``ends``: piece i maps to bytes ``begins[i]:ends[i]`` of the original text. A piece
    with no source text has an empty span. When a character is split into byte pieces, the last one gets
    the character's span. ``mark_ends`` adds the BOS and EOS ids. ``with_decoded`` adds ``decoded``, the
    result of decoding ``ids``, in the same pass.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD before encoding. Special
    tokens such as ``</s>`` are encoded as ordinary text. Null and duplicate ids pass through.
    """
    model = PieceModel(model_path)
    if mark_ends and min(model.begin_id, model.end_id) < 0:
        raise ValueError("The model has no begin and end ids")
    decoder = model.decoder() if with_decoded else None

    def encode_chunk(chunk):
        columns = {
            "doc_id": chunk["doc_id"],
            **_encode(model, chunk["text"].to_pylist(), mark_ends),
        }
        return (
            {**columns, "decoded": _decode(decoder, columns["ids"])}
            if with_decoded
            else columns
        )

    texts = select_id_and_text(
        docs.select("doc_id", make_valid_utf8("text").alias("text"))
    )
    return map_chunks(
        texts,
        encode_chunk,
        f"{_ENCODED_SCHEMA}, decoded STRING" if with_decoded else _ENCODED_SCHEMA,
    )


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row of ``encoded(doc_id, ids)`` into ``doc_id`` and ``text``.

    ``text`` is null if ``ids`` is null or contains a null or out-of-vocabulary id.
    """
    decoder = PieceModel(model_path).decoder()

    def decode_partition(batches):
        return (
            {"doc_id": batch["doc_id"], "text": _decode(decoder, batch["ids"])}
            for batch in batches
        )

    return map_partitions(
        encoded.select("doc_id", "ids"), decode_partition, "doc_id BIGINT, text STRING"
    )
