import random
import re

import pytest

from bootroom.llm.license_templates import Template
from bootroom.llm.licenses import scan_licenses
from bootroom.llm.queries import license_labels
from bootroom.llm.template_automata import Automaton
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower_ascii,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maps each template's markup to an equivalent regular expression over single-letter words.
REGEX_BY_TEMPLATE = {
    "a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> a": "a(bc?)?a",
    "<<beginOptional>>c<<endOptional>> b <<var;name=x;min=0;max=3>> c": "c?b.{0,3}c",
    "c <<var;name=x;min=2;max=3;match=a|b>>": "c[ab]{2,3}",
    "a <<beginOptional>>b b<<endOptional>><<beginOptional>>c<<endOptional>>": "a(bb)?c?",
}


def test_automaton_matches_equivalent_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abc", k=rng.randrange(14))) for _ in range(300)]
    templates = [
        Template(pattern, "x", markup) for markup, pattern in REGEX_BY_TEMPLATE.items()
    ]
    results = collect_by_id(
        scan_licenses(documents(spark, [", ".join(text) for text in texts]), templates)
    )
    for doc_id, text in enumerate(texts):
        expected = [
            (start, match.end(), pattern, "x")
            for start in range(len(text))
            for pattern in REGEX_BY_TEMPLATE.values()
            if (match := re.match(pattern, text[start:]))
        ]
        covered_positions = {
            start + i for start, length, *_ in expected for i in range(length)
        }
        assert list(map(tuple, results[doc_id].matches)) == expected
        assert results[doc_id].coverage == len(covered_positions) / max(len(text), 1)


def test_notices_match_only_with_required_wording(spark):
    isc_grant = (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is\n"
        " * hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    )
    cases = {
        isc_grant: ["isc"],
        isc_grant.replace("/or", "").upper(): ["isc"],
        isc_grant.replace("is\n", "is not\n"): [],
        isc_grant.replace("or without ", ""): [],
        "Licensed under CC BY-NC 4.0. All rights reserved.": [
            "all-rights-reserved",
            "cc-by-nc",
        ],
        "a cc by mistake": [],
        "under the terms of the GNU Lesser General Public License, version 2.1": [
            "gpl",
            "lgpl",
        ],
        "MIT_License, permit license, mit licensed": ["mit"],
        "filler " * 400_000 + "Apache\nLicense": ["apache"],
    }
    assert collect_sorted_rows(
        scan_licenses(documents(spark, cases)), "doc_id", "labels"
    ) == list(enumerate(cases.values()))


def test_matches_do_not_cross_document_boundaries(spark):
    assert (
        collect_sorted_rows(
            scan_licenses(
                make_df(spark, DOCS_SCHEMA, [(1, "mit"), (2, "license")]).coalesce(1)
            ),
            "labels",
        )
        == [([],)] * 2
    )


def test_handles_edge_case_inputs(spark):
    rows = [(None, "MIT License"), (-1, "x"), (-1, "x"), *enumerate(EDGE_CASE_TEXTS)]
    docs = with_clashing_columns(
        make_df(spark, DOCS_SCHEMA, rows), "matches", "labels", "n_words"
    )
    expected = [
        (
            doc_id,
            len(re.findall(WORD_PATTERN, lower_ascii(text))),
            float(doc_id is None),
        )
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(scan_licenses(docs), "doc_id", "n_words", "coverage")
        == expected
    )
    assert scan_licenses(docs.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "markup",
    ["", "<<var;name=x>> a", "a <<beginOptional>> b", "a <<endOptional>>", "a <<odd>>"],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton([markup])


def test_counts_every_license_mention(spark, data_dir, tmp_path):
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    rng = random.Random(0)
    fragments = [
        "MIT ",
        "license",
        "-apache\n",
        " general public ",
        "é",
        " ",
        "License, ",
    ]
    texts = [
        text
        for text, in collect_sorted_rows(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "text"
        )
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    results = collect_by_id(license_labels(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        words, row = re.findall(WORD_PATTERN, lower_ascii(text)), results[doc_id]
        mentions = {
            i: label
            for label, phrase in phrases.items()
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        }
        position_bounds = min(mentions, default=None), max(mentions, default=None)
        assert row[1:6] == (
            len(words),
            len(mentions),
            *position_bounds,
            ",".join(sorted(set(mentions.values()))),
        )
        assert set(mentions.values()) <= set(row.labels.split(",")) and bool(
            row.labels
        ) == (0 < row.score <= 1)
