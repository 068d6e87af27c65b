"""A SentencePiece BPE model with separate normalisation and merge steps, so each distinct word is encoded once."""

import os
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

from bootroom.llm.arrays import lengths_to_offsets
from bootroom.llm.normaliser import WORD_MARK, Normaliser
from bootroom.llm.words import SPACE, Words

DEFAULT_MODEL = "piece_bpe_32k.model"
ID_BYTES = 4

# Field numbers and enum values of the model file's protobuf messages.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_KIND, _USER_DEFINED = 3, 4
_MODEL_KIND = 3
_MARK_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BPE = 2
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5

# Appending this message to a model file clears the character map and disables the dummy prefix and space collapsing.
_NO_RULES = bytes(
    [_CHARACTER_MAP << 3 | 2, 0, _ADD_PREFIX << 3, 0, _SQUEEZE_SPACES << 3, 0]
)
_WITHOUT_NORMALISER = bytes([_NORMALISER << 3 | 2, len(_NO_RULES)]) + _NO_RULES

_MEMO_BYTES = 32 << 20
_CACHE_ENTRY_BYTES = 120


def _read_varint(message: bytes, place: int) -> tuple[int, int]:
    value = shift = 0
    while message[place] & 0x80:
        value = value | (message[place] & 0x7F) << shift
        shift = shift + 7
        place = place + 1
    return value | message[place] << shift, place + 1


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield tag >> 3, value


class PieceModel:
    """The normaliser, vocabulary and merge rules of a BPE model with byte fallback.

    Loading validates that no piece crosses a word boundary. A text can therefore be encoded by
    merging each *pre-token* (a word with its leading spaces) independently.
    """

    def __init__(self, path: str | None = None):
        """Load a local model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``. Only the driver needs it."""
        self._file = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        self._merger = SentencePieceProcessor(
            model_proto=self._file + _WITHOUT_NORMALISER
        )
        self._memo, self._memo_bytes = {}, 0
        processor = self._merger
        ids = range(self._merger.get_piece_size())
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self.pieces = [
            processor.id_to_piece(i).encode().replace(WORD_MARK, b" ") for i in ids
        ]
        self.widths = np.array(
            [1 if processor.is_byte(i) else len(self.pieces[i]) for i in ids], np.int32
        )

        fields = list(_iter_proto_fields(self._file))
        trainer_spec, norm_spec = (
            dict(
                _iter_proto_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        piece_types = (
            dict(_iter_proto_fields(value)).get(_PIECE_KIND)
            for number, value in fields
            if number == _PIECES
        )
        if trainer_spec.get(_MODEL_KIND) != _BPE or not trainer_spec.get(
            _BYTE_FALLBACK
        ):
            raise ValueError("The model must be of kind BPE, with byte fallback")
        if trainer_spec.get(_MARK_AS_SUFFIX) or not norm_spec.get(_MARK_SPACES, 1):
            raise ValueError("The model must mark the starts of words")
        if any(b" " in piece.lstrip(b" ") for piece in self.pieces):
            raise ValueError("The model has pieces that reach over the start of a word")
        if norm_spec.get(_CHARACTER_MAP) and _USER_DEFINED in piece_types:
            raise ValueError(
                "A model with a character map must not have user-defined pieces"
            )
        self.normalise = Normaliser(
            norm_spec.get(_CHARACTER_MAP, b""),
            bool(norm_spec.get(_ADD_PREFIX, 1)),
            bool(norm_spec.get(_SQUEEZE_SPACES, 1)),
        )

    def decoder(self) -> SentencePieceProcessor:
        """Return a processor for the unmodified model, used to decode ids to text."""
        return SentencePieceProcessor(model_proto=self._file)

    def merge(self, pre_tokens: Sequence[bytes]) -> list[bytes]:
        """Encode each normalised pre-token into piece ids, packed as 32-bit integers."""
        encoded = (
            self._merger.encode(list(pre_tokens), num_threads=1)
            if len(pre_tokens)
            else []
        )
        return [array("i", ids).tobytes() for ids in encoded]

    def merge_remembering(self, pre_tokens: Sequence[bytes]) -> list[bytes]:
        """Run ``merge`` with a size-bounded, per-task cache."""
        if self._memo_bytes > _MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        cache = self._memo
        misses = [pre_token for pre_token in pre_tokens if pre_token not in cache]
        encoded = self.merge(misses)
        cache.update(zip(misses, encoded))
        self._memo_bytes += (
            sum(map(len, misses))
            + sum(map(len, encoded))
            + _CACHE_ENTRY_BYTES * len(misses)
        )
        return list(map(cache.__getitem__, pre_tokens))


def split_pre_tokens(normalised: Sequence[bytes]) -> Words:
    """Split normalised texts into pre-tokens before each run of spaces."""
    data = np.frombuffer(b"".join(normalised), np.uint8)
    offsets = lengths_to_offsets(list(map(len, normalised)))
    is_space = data == SPACE
    is_start = np.append(is_space, False) & np.append(True, ~is_space)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start[:-1])
    return Words.cut(data, starts, np.searchsorted(starts, offsets))


def id_counts(packed: Sequence[bytes]) -> np.ndarray:
    """Return the number of ids in each packed result of ``merge``."""
    return np.fromiter(map(len, packed), np.int64, len(packed)) // ID_BYTES
