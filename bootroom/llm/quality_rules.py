"""Heuristic quality rules, recorded in a ledger of per-document metrics and failure bits.

``build_ledger`` scans the texts once. A policy is just a bitmask, so applying a different policy or
running rule ablations reads only the small ledger. Everything here uses native Spark SQL expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from bootroom.sources.scratch import materialize

# Failure condition for each rule. A rule's position is its bit in stored ledgers, so append new rules at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "100 * n_symbols > 25 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "capitals": "100 * n_capitals > 50 * word_chars",
    "digits": "100 * n_digits > 50 * word_chars",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "abuse": "n_abusive_words >= 2 AND 200 * n_abusive_words > n_words",
}

# Common English insults.
ABUSIVE_WORDS = """
    asshole bastard bitch clown cretin disgusting dumb dumbass fool garbage hateful idiot idiotic idiots imbecile
    jerk loser losers moron moronic morons pathetic scum scumbag stupid trash ugly useless vile worthless
""".split()

WINDOW_WORDS = 8

_PROBED_WORDS = (2, 5, 7)
_SHINGLE_WORDS = 5
_SKETCH_LENGTH = 4


def rule_bit(name: str) -> int:
    """Return a rule's bit flag in ``failure_bits``."""
    return 1 << list(RULES).index(name)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules used to reject documents."""

    version: int
    rules: Sequence[str]

    @property
    def mask(self) -> int:
        return sum(map(rule_bit, set(self.rules)))

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask)


BASE_POLICY = Policy(1, ("too_short", "repeated_passages"))
FORM_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "repeated_lines",
        "symbols",
        "word_length",
        "capitals",
        "digits",
        "broken_encoding",
    ),
)
CURRENT_POLICY = Policy(3, (*FORM_POLICY.rules, "abuse"))


def _let(value: Column, body) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows beginning at ``starts``, which must be in ascending order."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _filter_duplicate_keys(items: Column, key) -> Column:
    """Keep the items whose ``key`` occurs more than once. Items must sort primarily by that key."""

    def keep_adjacent_duplicates(ordered):
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                key(get(ordered, i - 1)), key(get(ordered, i + 1))
            ),
        )

    return _let(sort_array(items), keep_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows (n-grams) that occur more than once.

    Identical windows have the same fingerprint, a hash of four of their words. Only the few windows that
    share a fingerprint are built and compared in full, and texts with no such windows skip the sort.
    """

    def hash_window(first_word, pos):
        return xxhash64(
            first_word, *(get(words, pos + offset) for offset in _PROBED_WORDS)
        )

    def build_window(hash_and_pos):
        pos = hash_and_pos.bitwiseAND((1 << 31) - 1).cast("int")
        ngram = concat_ws(
            " ", *(get(words, pos + offset) for offset in range(WINDOW_WORDS))
        )
        return struct(ngram.alias("wording"), pos.alias("place"))

    def count_repeats(hashes):
        packed_hashes = transform(
            hashes, lambda window_hash, pos: shiftleft(window_hash, 32) + pos
        )
        candidates = transform(
            _filter_duplicate_keys(
                packed_hashes, lambda packed: shiftright(packed, 32)
            ),
            build_window,
        )
        starts = sort_array(
            _filter_duplicate_keys(candidates, lambda window: window.wording).place
        )
        return when(
            size(array_distinct(hashes)) < size(hashes),
            _let(starts, _count_covered_words),
        ).otherwise(0)

    hashes = transform(F.slice(words, 1, size(words) - WINDOW_WORDS + 1), hash_window)
    return when(size(words) > WINDOW_WORDS, _let(hashes, count_repeats)).otherwise(0)


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\S+"), 0)


def _normalise_word(word: Column) -> Column:
    return lower(rtrim(word, lit(".,;:!?")))


def _compute_metrics(parts: Column, abusive_words: Sequence[str]) -> Column:
    def count_chars(char_class):
        return length(regexp_replace(parts.unusual, f"[^{char_class}]+", ""))

    abusive_matches = F.filter(
        parts.words, lambda word: _normalise_word(word).isin(*abusive_words)
    )
    counts = {
        "n_words": size(parts.words),
        "word_chars": length(concat_ws("", parts.words)),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
        "n_repeat_words": _count_repeated_words(parts.words),
        "n_lines": size(parts.lines),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars("0-9"),
        "n_broken_chars": count_chars(r"\x00\x{FFFD}"),
        "n_abusive_words": size(abusive_matches),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _evaluate_rules(
    docs: DataFrame, passthrough_col: Column, abusive_words: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_col``, the quality metrics and ``failure_bits`` for each document."""
    text = coalesce("text", lit(""))
    parts = struct(
        _split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        regexp_replace(text, "[a-z ]+", "").alias("unusual"),
    )
    # Use a generator so the metrics are computed once; a projection would be inlined into every filter on it.
    metrics = docs.select(
        passthrough_col,
        inline(array(_let(parts, lambda x: _compute_metrics(x, abusive_words)))),
    )
    bits = sum(
        when(expr(condition), rule_bit(name)).otherwise(0)
        for name, condition in RULES.items()
    )
    return metrics.withColumn("failure_bits", bits.cast("long"))


def _weighted_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``toxic``, distinct ``words`` and ``weight`` for each sampled id whose text contains words.

    Texts whose bottom-k shingle sketches share a hash are treated as duplicates and split a weight of 1.
    """

    def extract_features(words):
        first_words = F.slice(
            words, 1, greatest(size(words) - _SHINGLE_WORDS + 1, lit(1))
        )
        shingles = transform(
            first_words, lambda _, i: xxhash64(F.slice(words, i + 1, _SHINGLE_WORDS))
        )
        sketch = F.slice(sort_array(array_distinct(shingles)), 1, _SKETCH_LENGTH)
        return struct(
            array_distinct(transform(words, _normalise_word)).alias("words"),
            sketch.alias("sketch"),
        )

    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(expr("int(max(toxic) = 1) AS toxic"))
    )
    sampled_labels = broadcast(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    grouped_docs = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "toxic")
    )
    features = grouped_docs.agg(
        array(_let(_split_words(F.max("text")), extract_features)).alias("facts")
    )
    examples = materialize(
        features.select("doc_id", "toxic", inline("facts")), "examples"
    )
    hashes = examples.select("doc_id", explode("sketch").alias("hash"))
    hash_counts = hashes.withColumn(
        "holders", F.count("*").over(Window.partitionBy("hash"))
    )
    return examples.join(
        broadcast(
            hash_counts.groupBy("doc_id").agg(expr("1 / max(holders) AS weight"))
        ),
        "doc_id",
    )


def learn_abusive_words(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> list[str]:
    """Return ``ABUSIVE_WORDS`` plus words in any language that predict toxicity in ``labels(doc_id, toxic)``.

    At most ``max_examples`` labels are sampled by hash; rows with nulls are ignored. A word is added
    if at least 90% of the examples containing it are toxic and the Chernoff bound puts the probability
    of that occurring by chance at no more than 1e-6.

    Duplicates and near-duplicates count as one example; otherwise every word of a heavily duplicated
    toxic text would be flagged as abusive. For duplicate ids, the lexicographically greatest text is used.
    """
    examples = _weighted_examples(docs, labels, max_examples)
    toxic_rate = expr("sum(toxic * weight) / sum(weight) AS share")
    base_rate = examples.agg(toxic_rate).first()[0]
    if base_rate in (None, 0, 1):
        return list(ABUSIVE_WORDS)
    words = examples.select("toxic", "weight", explode("words").alias("word"))
    word_stats = words.groupBy("word").agg(F.sum("weight").alias("n"), toxic_rate)
    chernoff_exponent = f"n * (share * ln(share / {base_rate}) + nvl((1 - share) * ln((1 - share) / (1 - {base_rate})), 0))"
    significant_words = word_stats.filter(
        f"share >= 0.9 AND share > {base_rate} AND {chernoff_exponent} >= ln(1e6)"
    )
    return sorted({*ABUSIVE_WORDS, *(row.word for row in significant_words.collect())})


def build_ledger(
    docs: DataFrame, abusive_words: Sequence[str] = ABUSIVE_WORDS
) -> DataFrame:
    """Return ``doc_id``, the quality metrics and ``failure_bits`` for each row of ``docs(doc_id, text)``.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier one. ``n_repeat_words`` counts the words in 8-word windows that occur
    more than once, including the first occurrence.

    Null text is treated as empty and fails ``too_short``. Null and duplicate ids pass through.
    """
    return _evaluate_rules(docs, col("doc_id"), abusive_words)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``failed_rules``, a comma-separated list of the policy's failed rules."""
    failed_rules = (
        when(policy.failures().bitwiseAND(rule_bit(name)) != 0, name) for name in RULES
    )
    return ledger.withColumns(
        {
            "kept": policy.failures() == 0,
            "policy_version": lit(policy.version),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def compute_ablations(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Measure the effect of toggling each rule in a policy. Returns one row per ``rule``, or none for an empty ledger.

    ``failing_docs`` counts the documents that fail the rule. ``changed_docs`` and ``changed_words`` count
    the documents, and their words, whose outcome flips when the rule is removed (if ``in_policy``) or
    added (if not). ``fails_with_bits`` flags the other rules failed by any of the failing documents,
    and ``implies_bits`` those failed by all of them.
    """
    pattern_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = array(
        *(
            struct(lit(name).alias("rule"), lit(rule_bit(name)).alias("bit"))
            for name in RULES
        )
    )
    bits, bit = col("failure_bits"), col("bit")
    fails_rule = bits.bitwiseAND(bit) != 0
    outcome_changes = (bits.bitwiseAND(bit.bitwiseXOR(policy.mask)) == 0) != (
        policy.failures() == 0
    )
    other_failures = when(fails_rule, bits.bitwiseXOR(bit))
    return (
        pattern_counts.select("*", inline(rules))
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(when(fails_rule, col("docs")).otherwise(0)).alias("failing_docs"),
            F.sum(when(outcome_changes, col("docs")).otherwise(0)).alias(
                "changed_docs"
            ),
            F.sum(when(outcome_changes, col("words")).otherwise(0)).alias(
                "changed_words"
            ),
            bit_or(other_failures).alias("fails_with_bits"),
            bit_and(other_failures).alias("implies_bits"),
        )
    )


def filter_by_policy(
    docs: DataFrame,
    policy: Policy = CURRENT_POLICY,
    abusive_words: Sequence[str] = ABUSIVE_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` that pass the policy, evaluating each independently in one scan without a shuffle."""
    return (
        _evaluate_rules(docs, struct("*").alias("row"), abusive_words)
        .filter(policy.failures() == 0)
        .select("row.*")
    )
