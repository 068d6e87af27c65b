"""Detect license notices in documents by template matching."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
)

from bootroom.llm.batches import select_id_and_text, map_chunks
from bootroom.llm.license_templates import TEMPLATES, Template
from bootroom.llm.template_automata import PUNCTUATION_TABLE, Automaton
from bootroom.llm.words import Words, split_words

_MATCH_SCHEMA = (
    "STRUCT<first_word: BIGINT, n_words: BIGINT, template: STRING, label: STRING>"
)


def _find_candidate_starts(
    words: Words, prefixes: Sequence[tuple[bytes, bytes | None]]
) -> np.ndarray:
    """Return the positions that match a template's first two words. The automaton runs only from these."""
    prefix_words = [
        b"",
        *sorted({word for prefix in prefixes for word in prefix if word}),
    ]
    is_prefix = np.zeros((len(prefix_words), len(prefix_words)), dtype=bool)
    for first, second in prefixes:
        is_prefix[
            prefix_words.index(first),
            prefix_words.index(second) if second else slice(None),
        ] = True
    word_ids = (
        pc.index_in(words.vocabulary, pa.array(prefix_words))
        .fill_null(0)
        .to_numpy()[words.codes]
    )
    return np.flatnonzero(is_prefix[word_ids, np.roll(word_ids, -1)])


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start position."""

    def merge_span(acc, match):
        start, end = (
            greatest(acc.end, match.first_word + length)
            for length in (0, match.n_words)
        )
        return struct((acc.words + end - start).alias("words"), end.alias("end"))

    return aggregate(
        matches,
        expr("struct(0L AS words, 0L AS end)"),
        merge_span,
        lambda acc: acc.words,
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Match the templates anywhere in each row of ``docs(doc_id, text)``, without a shuffle.

    Returns ``doc_id``, ``n_words``, ``matches``, their distinct sorted ``labels``, and ``coverage``, the
    fraction of words covered by a match. Each match has ``first_word`` (zero-based), ``n_words``,
    ``template`` and ``label``. Only the longest match per start position and template is kept, and
    matches are ordered by start position, then template.

    Null texts and texts without words have no matches and a coverage of 0. Null and duplicate ids pass through.
    """
    automaton = Automaton([template.markup for template in templates])
    prefixes = list(automaton.openings())

    def scan_chunk(chunk):
        words = split_words(chunk["text"], PUNCTUATION_TABLE)
        starts = _find_candidate_starts(words, prefixes)
        matches = [[] for _ in range(len(chunk))]
        for start, row in zip(
            starts.tolist(), (words.bounds.searchsorted(starts, "right") - 1).tolist()
        ):
            remaining_words = (
                words.vocabulary[code].as_py()
                for code in words.codes[start : words.bounds[row + 1]]
            )
            for template_index, length in sorted(
                automaton.longest_matches(remaining_words).items()
            ):
                name, label, _ = templates[template_index]
                matches[row].append((start - words.bounds[row], length, name, label))
        return {
            "doc_id": chunk["doc_id"],
            "n_words": np.diff(words.bounds),
            "matches": matches,
        }

    scanned = map_chunks(
        select_id_and_text(docs),
        scan_chunk,
        f"doc_id BIGINT, n_words BIGINT, matches ARRAY<{_MATCH_SCHEMA}>",
    )
    return scanned.withColumns(
        {
            "labels": sort_array(array_distinct("matches.label")),
            "coverage": _count_covered_words(col("matches"))
            / greatest("n_words", lit(1)),
        }
    )
