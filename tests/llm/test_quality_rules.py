import random
import re
from collections import Counter

from bootroom.llm.quality_rules import (
    ABUSIVE_WORDS,
    BASE_POLICY,
    CURRENT_POLICY,
    FORM_POLICY,
    RULES,
    Policy,
    compute_ablations,
    learn_abusive_words,
    apply_policy,
    build_ledger,
    filter_by_policy,
    rule_bit,
)
from bootroom.llm.queries import quality_verdicts
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    random_words,
    with_clashing_columns,
    split_words,
)
from tests.support import make_df, get_executed_plan, collect_sorted_rows

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

CLEAN_WORDS = [
    prefix + suffix
    for prefix in "ba ke mi no ru".split()
    for suffix in "lan ter sil dor mun pax vey zon".split()
]

# Synthetic texts that each fail exactly one rule.
FAILING_TEXT_BY_RULE = {
    "too_short": " ".join(CLEAN_WORDS[:19]),
    "repeated_passages": " ".join(CLEAN_WORDS + CLEAN_WORDS[:8]),
    "repeated_lines": " ".join(CLEAN_WORDS) + "\nagain" * 3,
    "symbols": " ".join(f"{word}#" for word in CLEAN_WORDS),
    "word_length": " ".join(word * 5 for word in CLEAN_WORDS),
    "capitals": " ".join(CLEAN_WORDS).upper(),
    "digits": " ".join(f"{word}1234567" for word in CLEAN_WORDS),
    "broken_encoding": " ".join(CLEAN_WORDS) + "\ufffd" * 3,
    "abuse": " ".join(CLEAN_WORDS) + " Stupid idiot!",
}


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "é# ", " \n"], k=rng.randrange(90)))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *FAILING_TEXT_BY_RULE.values(),
        "x " * 8,
        "x " * 9,
        " ".join(rng.choices(CLEAN_WORDS[:4], k=200_000)),
    ]
    assert collect_sorted_rows(
        build_ledger(documents(spark, texts)), *METRIC_COLUMNS
    ) == [(i, *compute_expected_metrics(text)) for i, text in enumerate(texts)]


def test_each_rule_sets_its_own_failure_bit(spark):
    verdicts = collect_by_id(
        apply_policy(
            build_ledger(
                documents(
                    spark,
                    [*map(FAILING_TEXT_BY_RULE.get, RULES), " ".join(CLEAN_WORDS[:20])],
                )
            )
        )
    )
    for index, name in enumerate(RULES):
        row = verdicts[index]
        assert (row.failure_bits, row.failed_rules, row.kept) == (
            1 << index,
            name,
            False,
        )
    assert verdicts[len(RULES)].kept


def test_ablations_match_toggling_each_rule(spark):
    ledger = build_ledger(
        documents(
            spark,
            [*FAILING_TEXT_BY_RULE.values(), "SHORT LOUD", " ".join(CLEAN_WORDS), None],
        )
    ).cache()
    report = collect_by_id(compute_ablations(ledger, FORM_POLICY), "rule")
    baseline_count = apply_policy(ledger, FORM_POLICY).filter("kept").count()
    for name in RULES:
        toggled_count = (
            apply_policy(ledger, Policy(0, set(FORM_POLICY.rules) ^ {name}))
            .filter("kept")
            .count()
        )
        assert report[name].changed_docs == abs(toggled_count - baseline_count)
        assert report[name].in_policy == (name != "abuse")
    capitals = report["capitals"]
    assert (capitals.failing_docs, capitals.fails_with_bits, capitals.implies_bits) == (
        2,
        rule_bit("too_short"),
        0,
    )


def test_filter_preserves_columns_and_computes_metrics_once_in_jvm(spark):
    rows = [
        (None, " ".join(CLEAN_WORDS)),
        (1, FAILING_TEXT_BY_RULE["abuse"]),
        (1, FAILING_TEXT_BY_RULE["abuse"]),
        (2, None),
    ]
    docs = with_clashing_columns(
        make_df(spark, DOCS_SCHEMA, rows), "n_words", "failure_bits", "row"
    )
    assert collect_sorted_rows(filter_by_policy(docs, CURRENT_POLICY)) == [
        (*rows[0], "clash", "clash", "clash")
    ]
    assert collect_sorted_rows(filter_by_policy(docs, BASE_POLICY), "doc_id") == [
        (None,),
        (1,),
        (1,),
    ]
    plan = get_executed_plan(filter_by_policy(docs))
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )


def test_learns_non_english_abusive_words_from_labels(spark):
    # "Grok" is a synthetic abusive word; "rare" appears in too few toxic documents to be learned.
    texts = [
        " ".join(random.Random(i).sample(CLEAN_WORDS, len(CLEAN_WORDS)))
        for i in range(100)
    ]
    texts = [
        text + " Grok, grok!" * (i < 12) + " rare" * (i < 3)
        for i, text in enumerate(texts)
    ]
    docs = with_clashing_columns(documents(spark, [*texts, None]), "toxic", "word")
    label_rows = [*((i, int(i < 12)) for i in range(1, 101)), (None, 1), (0, None)]
    labels = make_df(spark, "doc_id BIGINT, toxic INT", label_rows)
    words = learn_abusive_words(docs, labels)
    assert (
        set(words) == {*ABUSIVE_WORDS, "grok"}
        and learn_abusive_words(docs, labels.limit(0)) == ABUSIVE_WORDS
    )
    assert collect_sorted_rows(
        filter_by_policy(docs, abusive_words=words), "doc_id"
    ) == [(i,) for i in range(12, 100)]


def test_duplicated_toxic_documents_do_not_bias_learned_words(spark):
    # "Grok" is a synthetic abusive word. A third of the examples are near-duplicates of one text, and one row is duplicated.
    rng = random.Random(0)
    base = random_words(rng, 200)
    texts = [random_words(rng, 100) for _ in range(400)] + [
        apply_random_edits(rng, base, 2) for _ in range(200)
    ]
    rows = [
        (i, " ".join(["grok"] * (i >= 370) + words)) for i, words in enumerate(texts)
    ]
    labels = make_df(
        spark, "doc_id BIGINT, toxic INT", [(i, int(i >= 370)) for i, _ in rows]
    )
    assert set(
        learn_abusive_words(
            make_df(spark, DOCS_SCHEMA, rows + [rows[380]] * 200), labels
        )
    ) == {*ABUSIVE_WORDS, "grok"}


def test_handles_empty_input(spark):
    assert compute_ablations(build_ledger(documents(spark, []))).isEmpty()


def test_drops_low_quality_and_keeps_high_quality_sample_documents(spark, data_dir):
    verdicts = quality_verdicts(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    assert verdicts.filter("base_failed AND kept").isEmpty()
    pass_rates = (
        verdicts.filter("toxic = 0")
        .selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    pass_rates = dict(pass_rates.collect())
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.85
