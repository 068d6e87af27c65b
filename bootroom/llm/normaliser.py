"""SentencePiece text normalisation that tracks the source offset of every output byte."""

import re
from collections.abc import Iterator

import numpy as np

WORD_MARK = "▁".encode()


class CharacterMap:
    """A model's compiled rewrite rules: a double-array trie over bytes, followed by NUL-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4:trie_end], "<u4").tolist()
        self._replacements = compiled[trie_end:]

    def __bool__(self) -> bool:
        return bool(self._units)

    def _children(self, node: int) -> int:
        unit = self._units[node]
        return node ^ ((unit >> 10) << (8 if unit & 0x200 else 0))

    def _walk(self, text: bytes, start: int) -> Iterator[int]:
        """Yield the trie node reached after each byte from ``start``, while the bytes match a rule prefix."""
        node = 0
        for pos in range(start, len(text) if self else start):
            node = self._children(node) ^ text[pos]
            if not text[pos] or self._units[node] & 0x800000FF != text[pos]:
                return
            yield node

    def longest_rule(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Return the length and replacement of the longest rule matching at ``start``, or None."""
        matches = [
            (length, node)
            for length, node in enumerate(self._walk(text, start), 1)
            if self._units[node] & 0x100
        ]
        if not matches:
            return None
        length, node = matches[-1]
        offset = self._units[self._children(node)] & 0x7FFFFFFF
        return length, self._replacements[offset : self._replacements.index(0, offset)]

    def possible_starts(self) -> list[bytes]:
        """Return regex patterns that together find every position where a rule may match, skipping plain ASCII."""
        if not self:
            return []
        ascii_bytes = [bytes([code]) for code in range(128)]
        rule_starts = [
            first
            for first in ascii_bytes
            if self.longest_rule(first, 0)
            or any(
                len(list(self._walk(first + second, 0))) == 2 for second in ascii_bytes
            )
        ]
        return [
            rb"[\xc0-\xff]",
            rb"[\x00-\x7f](?=[\xc0-\xff])",
            *map(re.escape, rule_starts),
        ]


class Normaliser:
    """Normalises valid UTF-8 as a model does before BPE merging. A space represents the word boundary marker."""

    def __init__(self, compiled_map: bytes, add_prefix: bool, collapse_spaces: bool):
        self._map = CharacterMap(compiled_map)
        self._add_prefix = add_prefix
        self._squeeze = collapse_spaces
        patterns = self._map.possible_starts() + [rb" (?= )"] * collapse_spaces
        self._next_stop = re.compile(b"|".join(patterns)) if patterns else None

    def _rewrite(self, text: bytes) -> Iterator[tuple[bytes, np.ndarray]]:
        """Yield unchanged spans and replacements in order, each with the source offsets of its bytes."""
        copy_start = pos = 0
        while self._next_stop and (match := self._next_stop.search(text, pos)):
            start, pos = match.span()
            rule = self._map.longest_rule(text, start) or (
                match[0] == b" " and (1, b" ")
            )
            if rule:
                length, replacement = rule
                yield text[copy_start:start], np.arange(
                    copy_start, start, dtype=np.int32
                )
                yield replacement, np.full(len(replacement), start, np.int32)
                copy_start = pos = start + length
        yield text[copy_start:], np.arange(copy_start, len(text), dtype=np.int32)

    def _after_leading_spaces(self, text: bytes) -> int:
        pos = 0
        while (rule := self._map.longest_rule(text, pos) or (1, text[pos : pos + 1]))[
            1
        ] == b" ":
            pos += rule[0]
        return pos

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset in ``text`` of each output byte, plus the end offset."""
        parts, after_space = [], self._squeeze
        for part, offsets in self._rewrite(text):
            trimmed = part.lstrip(b" ") if after_space else part
            if trimmed:
                parts.append((trimmed, offsets[-len(trimmed) :]))
                after_space = self._squeeze and trimmed.endswith(b" ")
        if self._add_prefix and text:
            parts.insert(
                0,
                (
                    b" ",
                    np.array(
                        [self._after_leading_spaces(text) if self._squeeze else 0],
                        np.int32,
                    ),
                ),
            )
        normalised = b"".join(part for part, _ in parts)
        offsets = np.concatenate(
            [*(offsets for _, offsets in parts), np.array([len(text)], np.int32)]
        )
        if not normalised.isascii():
            normalised, offsets = _align_characters(normalised, offsets)
        if self._squeeze:
            normalised = normalised.rstrip(b" ")
        return normalised, offsets[: len(normalised) + 1]


def _align_characters(
    normalised: bytes, offsets: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Map continuation bytes to their lead byte's source offset, and replace literal word markers with spaces."""
    offsets[:-1][np.frombuffer(normalised, np.uint8) >> 6 == 0b10] = 0
    offsets = np.maximum.accumulate(offsets)
    if WORD_MARK not in normalised:
        return normalised, offsets
    continuations = [
        pos
        for match in re.finditer(WORD_MARK, normalised)
        for pos in range(match.start() + 1, match.end())
    ]
    return normalised.replace(WORD_MARK, b" "), np.delete(offsets, continuations)
