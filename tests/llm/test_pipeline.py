import pytest

import corpus_pipeline
from bootroom.llm.decontamination import find_benchmark_matches
from bootroom.llm.tables import read_corpus_table
from bootroom.sources.scratch import materialize
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, with_clashing_columns
from tests.llm.test_jaccard import brute_force_jaccard
from tests.support import make_df, collect_sorted_rows


def run_stages(spark, docs, data_dir):
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    for stage_input, stage_output in zip(results, results[1:-1]):
        assert (
            stage_output.dtypes == docs.dtypes
            and stage_output.exceptAll(stage_input).isEmpty()
        )
    return results[1:]


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sampled, filtered, deduplicated, decontaminated, encoded = run_stages(
        spark, docs, data_dir
    )
    assert (
        docs.count()
        > sampled.count()
        > filtered.count()
        > deduplicated.count()
        > decontaminated.count()
        > docs.count() / 2
    )
    groups = brute_force_jaccard(dict(collect_sorted_rows(filtered, "doc_id", "text")))
    assert collect_sorted_rows(deduplicated, "doc_id") == sorted(
        {(root,) for _, _, root, _ in groups}
    )
    assert set(
        collect_sorted_rows(deduplicated.subtract(decontaminated), "doc_id")
    ) == set(collect_sorted_rows(find_benchmark_matches(deduplicated, items), "doc_id"))
    assert collect_sorted_rows(encoded, "doc_id") == collect_sorted_rows(
        decontaminated, "doc_id"
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(encoded)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *enumerate(EDGE_CASE_TEXTS),
            *enumerate(EDGE_CASE_TEXTS),
            (None, None),
            (None, "a b"),
        ],
    ],
)
def test_each_stage_handles_edge_case_and_empty_inputs(spark, data_dir, rows):
    docs = with_clashing_columns(
        make_df(spark, DOCS_SCHEMA, rows),
        "kept",
        "row",
        "n_words",
        "component_id",
        "is_target",
        "ids",
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = stage(spark, docs, data_dir)
        assert stage_output.dtypes == docs.dtypes and set(
            collect_sorted_rows(stage_output)
        ) <= set(collect_sorted_rows(docs))
    assert corpus_pipeline.encode(spark, docs, data_dir).count() == len(rows)
