"""Exact token counting that skips the merge step for words known to be a single token."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from bootroom.llm.arrays import row_sums
from bootroom.llm.batches import select_id_and_text, map_chunks
from bootroom.llm.piece_model import PieceModel, id_counts, split_pre_tokens


def find_single_token_strings(model: PieceModel) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token on their own.

    Being in the vocabulary is not enough: merges may never produce a piece, as with ``<s>`` or ``<0x0A>``.
    Each string is therefore checked once, before any text is read.
    """
    return pa.array(model.pieces, pa.binary()).filter(
        id_counts(model.merge(model.pieces)) == 1
    )


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Count the SentencePiece tokens in each row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` (excluding BOS and EOS), ``n_pre_tokens`` and
    ``n_whole_tokens``, the pre-tokens counted without merging. Nothing is shuffled or truncated.

    Null text is treated as empty, and invalid UTF-8 as U+FFFD. Special tokens such as
    ``</s>`` are treated as plain text. Null and duplicate ids pass through.
    """
    model = PieceModel(model_path)
    single_token_strings = find_single_token_strings(model)

    def count_chunk_tokens(chunk):
        pre_tokens = split_pre_tokens(
            [model.normalise(text)[0] for text in chunk["text"].to_pylist()]
        )
        is_single_token = pc.is_in(
            pre_tokens.vocabulary, single_token_strings
        ).to_numpy(zero_copy_only=False)
        token_counts = np.ones(len(is_single_token), np.int64)
        token_counts[~is_single_token] = id_counts(
            model.merge_remembering(pre_tokens.spellings()[~is_single_token].tolist())
        )
        return {
            "doc_id": chunk["doc_id"],
            "n_bytes": pc.binary_length(chunk["text"]),
            "n_tokens": row_sums(token_counts[pre_tokens.codes], pre_tokens.bounds),
            "n_pre_tokens": np.diff(pre_tokens.bounds),
            "n_whole_tokens": row_sums(
                is_single_token[pre_tokens.codes], pre_tokens.bounds
            ),
        }

    texts = select_id_and_text(
        docs.select("doc_id", make_valid_utf8("text").alias("text"))
    )
    schema = "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT, n_pre_tokens BIGINT, n_whole_tokens BIGINT"
    return map_chunks(texts, count_chunk_tokens, schema)
