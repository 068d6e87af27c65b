"""Small synthetic test corpora and pure Python reference implementations of the operators."""

import random
import re

from tests.support import make_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

# Texts that tend to break word splitting and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c",
    "one",
    "One two three four",
    "  leading and trailing  ",
    "no\u00a0break\u2003wide\x1cseparator\x85next",
    "ÉCOLE École İstanbul ß ﬁ ① ｆｕｌｌ",
    "emoji 😀👩‍👩‍👧 and 𝔘𝔫𝔦 中文没有空格",
    "nul\x00inside and \ufffd too",
    "<s> </s> <unk> <0x0A> ▁marks▁▁ written ▁",
    "line\r\nline\r\n\r\n\nline",
    " " * 70 + "x" * 3000,
]


def vocabulary(size=3000):
    return [f"w{index}" for index in range(size)]


def random_words(rng: random.Random, length: int) -> list[str]:
    return rng.choices(vocabulary(), k=length)


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [random_words(rng, 1), [words[index], *random_words(rng, 1)], []]
        )
    return words


def documents(spark, texts, num_partitions=3):
    """Build a documents DataFrame from ``texts``, with ``doc_id`` starting at 0."""
    return make_df(spark, DOCS_SCHEMA, list(enumerate(texts))).repartition(
        num_partitions
    )


def with_clashing_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'clash' AS {name}" for name in names))


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width=5):
    words = split_words(lower_ascii(text))
    return {
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }
