import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from bootroom.llm import url_filter
from bootroom.llm.queries import URL_RULES, url_verdicts
from bootroom.llm.url_filter import apply_url_rules
from tests.llm.corpus import lower_ascii, with_clashing_columns
from tests.support import (
    assert_matches_sql,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
)

PAGES = "page_id BIGINT, url STRING"
RULES = "host STRING, path STRING, verdict STRING"


def brute_force_verdict(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower_ascii(host), slash + path
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if (host == rule_host or host.endswith(f".{rule_host}"))
        and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_nested_rules_match_brute_force(spark):
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/a", "/é", "/😀"], k=rng.randrange(4)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    urls = [
        "http://" + "".join(random_host_and_path()) + rng.choice(["", "?/a", "#/a"])
        for _ in range(3000)
    ]
    verdicts = apply_url_rules(
        make_df(spark, PAGES, list(enumerate(urls))), make_df(spark, RULES, rules)
    )
    assert collect_sorted_rows(verdicts) == [
        (page_id, *brute_force_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]
    assert not re.search("Broadcast|Cartesian", get_executed_plan(verdicts))


def test_returns_expected_verdicts_for_example_urls(spark):
    cases = {
        "https://WWW.Example.NET/en/1?x=/de/": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "x://example.com/de/\n://y#z": (
            "example.com",
            "/de/\n://y",
            "example.com/de/",
            "block",
        ),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://É.net?/": ("É.net", "", None, "allow"),
        "http://"
        + "a." * 50_000
        + "org/fr/": ("a." * 50_000 + "org", "/fr/", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts = apply_url_rules(
        make_df(spark, PAGES, list(enumerate(cases))), spark.sql(URL_RULES)
    )
    assert collect_sorted_rows(verdicts) == [
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    ]


@pytest.mark.parametrize("page_id", ["id", "bigint(NULL)"])
def test_hot_url_is_distributed_across_range_partitions(spark, monkeypatch, page_id):
    monkeypatch.setattr(url_filter, "_COPIES_AT_ONCE", 64)
    original_into_ranges = url_filter._into_ranges
    partition_sizes = []

    def record_partition_sizes(df):
        partition_sizes.extend(
            row["count"]
            for row in original_into_ranges(df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return original_into_ranges(df)

    monkeypatch.setattr(url_filter, "_into_ranges", record_partition_sizes)
    pages = spark.range(8000, numPartitions=32).selectExpr(
        f"{page_id} AS page_id", "'http://hot.net/' AS url"
    )
    assert (
        apply_url_rules(pages, spark.sql(URL_RULES)).filter("verdict = 'block'").count()
        == 8000
    )
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_handles_edge_case_inputs(spark):
    page_rows = [(None, "x://a/"), (1, "x://b/"), (1, "x://b/")]
    pages = with_clashing_columns(
        make_df(spark, PAGES, page_rows), "host", "path", "rule", "key"
    )
    rule_rows = [
        ("A", None, "allow"),
        ("a", "", "block"),
        (None, "/", "block"),
        ("b", "/", None),
        ("", "/", "block"),
    ]
    rules = with_clashing_columns(make_df(spark, RULES, rule_rows), "depth")
    assert collect_sorted_rows(apply_url_rules(pages, rules)) == [
        (None, "a", "/", "a", "block"),
        *[(1, "b", "/", None, "allow")] * 2,
    ]
    assert (
        collect_sorted_rows(apply_url_rules(pages, rules.limit(0), "block"), "verdict")
        == [("block",)] * 3
    )
    assert (
        apply_url_rules(pages.limit(0), rules).isEmpty()
        and apply_url_rules(pages.limit(0), rules.limit(0)).isEmpty()
    )
    with pytest.raises(ValueError):
        apply_url_rules(pages, rules, "maybe")


def test_matches_sql_on_sample_pages(spark, data_dir):
    assert_matches_sql(spark, url_verdicts, data_dir)
