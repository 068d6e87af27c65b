"""Boundary-value tests for each cleaning rule. All inputs are synthetic."""

from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bootroom import PLAYER_PROFILE, with_limits, with_rules
from bootroom.functions.rules import (
    BoundedInteger,
    Euros,
    Expression,
    Matching,
    Measure,
    OneOf,
    Percentage,
)
from bootroom.plans.repair.gaps import FALLBACK_RULES
from tests import support
from tests.support import make_df

RULES = {
    **PLAYER_PROFILE,
    **{f"second {name}": rule for name, rule in FALLBACK_RULES.items()},
    "percentage": Percentage(),
    "shirt number": BoundedInteger(1, 99, digits=(1, 2), line_end=False),
    "apostrophe": OneOf(("côte d'or", "a\\b")),
    "alternatives": Matching("a|b"),
    "expression": Expression("nullif(upper({cell}), 'N/A')"),
}
MANY_LABEL_URL = "http://" + "a." * 50_000 + "org"

# Rule name -> ({valid input: expected value}, [invalid inputs]).
CASES = {
    "full_name": (
        {
            "  A. Núñez ": "A. Núñez",
            "a  b": "a  b",
            "   ": "",
            "\ta\n": "\ta\n",
            "\xa0a": "\xa0a",
        },
        [],
    ),
    "profile_url": (
        {
            " https://example.com/p/1?x=2#y ": "https://example.com/p/1?x=2#y",
            **{
                url: url
                for url in (
                    "HTTP://EXAMPLE.COM",
                    "http://localhost:8080/",
                    "http://999.1.1.1",
                )
            },
            **{
                url: url
                for url in (
                    "http://example.com.?q",
                    "http://example.com\r\n",
                    "http://1.2.3.4.org",
                )
            },
            **{
                url: url
                for url in (
                    f"http://{'a' * 63}.org",
                    "http://localhost.org",
                    MANY_LABEL_URL,
                )
            },
        },
        [
            *(
                "ftp://example.com",
                "example.com",
                "http://example",
                "http://example.com/a b",
                "http://example.com#x",
            ),
            *(
                "http://example.com?",
                "http://u@example.com",
                "http://-a.example.com",
                "http://a-.example.com",
                "",
            ),
            *(
                "http://a_b.example.com",
                "http://a.example",
                "http://[::1]/",
                f"http://{'a' * 64}.org",
                "http://a..org",
            ),
            *(
                "http://example.com:/",
                "http://1.2.3.4.",
                "httpſ://example.com",
                "http://example.com\n\n",
            ),
        ],
    ),
    "pac": (
        {
            "0": 0,
            "100": 100,
            " 85 ": 85,
            "007": 7,
            "099": 99,
            "85\n": 85,
            "85\r\n ": 85,
            "85\r": 85,
        },
        [
            "101",
            "-1",
            "+5",
            "85+2",
            "85.0",
            "0085",
            "\t85",
            "",
            "85 \n",
            "85\n\n",
            "85\n\r",
            "８５",
            "85\u2028",
        ],
    ),
    "total_stats": (
        {
            "0": 0,
            "12.7": 12,
            "012.": 12,
            "2147483647": 2147483647,
            "7 \t\n\x0b": 7,
            "0" * 40 + "5": 5,
        },
        [
            "12abc",
            "-3",
            "+5",
            "1,234",
            "1e3",
            "2147483648",
            "",
            "\t7",
            ".5",
            "1.2.3",
            "9" * 400,
        ],
    ),
    "index": (
        {" 42 ": 42, "-3.9": -3, "+5": 5, "\t7\n": 7, "-2147483648": -2147483648},
        ["abc", "1e3", "99999999999", ".5", "", "-", "#3", "7\x00"],
    ),
    "joined": (
        {
            "Jul 1, 2004": date(2004, 7, 1),
            " jUL 01, 2004 ": date(2004, 7, 1),
            "Feb 29, 2020": date(2020, 2, 29),
            "Oct 10, 1582": date(1582, 10, 10),
            "Dec 30, 2011": date(2011, 12, 30),
            "Dec 31, 9999": date(9999, 12, 31),
        },
        [
            *(
                "Feb 29, 2021",
                "Feb 29, 1500",
                "July 1, 2004",
                "Jul 1, 04",
                "Jul  1, 2004",
                "2004-07-01",
                "N/A",
                "",
            ),
            *(
                "Jul 1, 2004\n",
                "Jul 1, +999999",
                "Jul 0, 2004",
                "Jul 1, 0999",
                "Foo 1, 2004",
                "Anf 1, 2004",
            ),
        ],
    ),
    "wage": (
        {
            "€560K": 560.0,
            "€1.5M": 1500.0,
            "€500": 0.5,
            "€0": 0.0,
            "€1005": 1.0,
            "€.5K": 0.5,
            " €7.M\n ": 7000.0,
        },
        ["560K", "$5K", "€5k", "€-5K", "€1,000", "€ 5K", "€1.2.3M", "€.", "€", "€1e3"],
    ),
    "value": (
        {
            "€67.5M": 67.5,
            "€2500000": 2.5,
            "€285K": 0.28,
            "€125K": 0.13,
            "€500": 0.0,
            "€" + "9" * 40: float("inf"),
        },
        ["€5B", "€5KM", "N/A"],
    ),
    "weak_foot": ({"0": 0, " 5 ": 5, "3\n": 3}, ["6", "05", "4★", "-1", ""]),
    "age": ({"16": 16, " 65 ": 65, "59": 59}, ["15", "66", "016", "9", "20.0"]),
    "update_version": (
        {" 000001 ": "000001", "210005\x85": "210005\x85"},
        ["21005", "2100050", "21000a"],
    ),
    "id": (
        {"00123": "00123", "12345678": "12345678", "123\n": "123\n"},
        ["123456789", "-1", "12a", "", "1\n\n"],
    ),
    "height": (
        {
            "120cm": 120.0,
            "240cm\n": 240.0,
            "170.015cm": 170.02,
            "170.01499999999999999999cm": 170.01,
            "180.cm": 180.0,
        },
        [
            "119.999cm",
            "240.001cm",
            "180 cm",
            "180CM",
            "180",
            "5'9\"",
            "1.8.0cm",
            ".cm",
            "9" * 400 + "cm",
        ],
    ),
    "weight": (
        {"40kg": 40.0, "115.000001kg": 115.0, " 72.005kg": 72.01},
        ["39.9kg", "116kg", "159lbs", "7..2kg"],
    ),
    "preferred_foot": (
        {"Left": "Left", " RIGHT ": "RIGHT"},
        ["Both", "L", "Left\n", "", "rıght"],
    ),
    "work_rate": (
        {"High": "High", " low ": "low", "MEDIUM": "MEDIUM"},
        ["Med", "High/Low"],
    ),
    "best_position": (
        {"ST": "ST", " gk ": "gk", "Lwb": "Lwb"},
        ["SUB", "ST, CF", "SW", ""],
    ),
    "team_contract": (
        {
            '\n"2004 ~ 2021"\r\n': "2004~2021",
            "On\x0b Loan": "OnLoan",
            " ": "",
            "a\xa0": "a\xa0",
        },
        [],
    ),
    "performance": ({" 007 ": "007", "85\n": "85\n"}, ["101", ""]),
    "total_performance": ({" 12pts ": "12pts", "1\n2": "1\n2"}, ["pts", "\t1", ""]),
    "stars": ({" 5": "5"}, ["6"]),
    "percentage": (
        {"87.5%": 0.875, " 100.0% ": 1.0, "0%": 0.0, "0050%": 0.5, "0.5%": 0.005},
        ["100.01%", "101%", "1000%", ".5%", "5.%", "50", "50%\n", "%"],
    ),
    "shirt number": ({"07": 7, " 99": 99}, ["0", "00", "100", "7\n"]),
    "apostrophe": ({"CÔTE D'OR": "CÔTE D'OR", "a\\b": "a\\b"}, ["cote d'or"]),
    "alternatives": ({" a": "a", "b ": "b"}, ["ab", "xb"]),
    "expression": ({"a": "A"}, ["n/a"]),
    "second height": (
        {"5'9\"": 175.26, " 6'00\" ": 182.88, "7'10\"": 238.76},
        ["7'11\"", "3'11\"", "5'12\"", "5'9"],
    ),
    "second weight": (
        {"159lbs": 72.12, "089lbs": 40.37},
        ["88lbs", "254lbs", "159 lbs", "159lbs\n"],
    ),
    "second overall_rating": (
        {"85+2": 85, " 100-1234": 100},
        ["101+1", "0085+1", "85+", "+2", "85+2\n"],
    ),
    "second joined": (
        {" 2020-02-29 ": date(2020, 2, 29)},
        ["2021-02-29", "0999-01-01", "2020-2-9", "2020-02-29\n"],
    ),
}

# Samoa skipped 30 December 2011, so this time zone exposes rules that parse dates via timestamps.
NON_DEFAULT_SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Apia",
    "spark.sql.legacy.timeParserPolicy": "EXCEPTION",
    "spark.sql.parser.escapedStringLiterals": "true",
}


def evaluate(spark, inputs, *expressions):
    table = (
        make_df(spark, "cell STRING", [(text,) for text in inputs])
        .selectExpr(*expressions)
        .toArrow()
    )
    return [column.to_pylist() for column in table.columns]


@pytest.mark.parametrize(
    "session", [{}, NON_DEFAULT_SETTINGS], ids=["default", "unusual"]
)
@pytest.mark.parametrize("name", CASES)
def test_rule_parses_valid_inputs_and_rejects_invalid_inputs(spark, name, session):
    valid_cases, invalid_inputs = CASES[name]
    rule = RULES[name]
    with support.settings(spark, session):
        values, validity_flags = evaluate(
            spark,
            [*valid_cases, *invalid_inputs, None],
            rule.value("cell"),
            rule.keeps("cell"),
        )
    float_type = float if name == "percentage" else np.float32
    expected = [
        float(float_type(value)) if isinstance(value, float) else value
        for value in valid_cases.values()
    ]
    assert values == expected + [None] * (len(invalid_inputs) + 1)
    assert validity_flags[:-1] == [True] * len(valid_cases) + [False] * len(
        invalid_inputs
    )


def test_contract_start_and_end_years_are_parsed_independently(spark):
    year_ranges = {
        "\n2004 ~ 2021": (2004, 2021),
        "2004~": (2004, None),
        "Club 2004 ~ 2021": (None, 2021),
        "2025~2020": (2025, 2020),
        "1000~0999": (1000, None),
        "2004~2010~2021": (None, None),
        "21~22": (None, None),
        "2004": (None, None),
    }
    start_dates, end_dates = evaluate(
        spark, year_ranges, *PLAYER_PROFILE["team_contract"].derived("cell").values()
    )
    assert list(zip(start_dates, end_dates)) == [
        tuple(year and date(year, 1, 1) for year in years)
        for years in year_ranges.values()
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(low=st.integers(-5, 1100), span=st.integers(-1, 1100), fewest=st.integers(1, 3))
def test_bounded_integer_enforces_arbitrary_bounds(spark, low, span, fewest):
    inputs = [
        f"{number:0{width}}" for width in (1, 2, 3) for number in range(10**width)
    ]
    rule = BoundedInteger(low, low + span, digits=(fewest, 3))
    (values,) = evaluate(spark, inputs, rule.value("cell"))
    assert values == [
        int(text) if len(text) >= fewest and low <= int(text) <= low + span else None
        for text in inputs
    ]
    assert set(rule.usual_texts()) == {
        text for text, value in zip(inputs, values) if str(value) == text
    }


def test_rule_is_callable_as_column_function(spark):
    prices_df = make_df(spark, "`asking price` STRING", [("€2M",)])
    assert prices_df.select(Euros("K")("asking price")).first()[0] == 2000


def test_custom_profiles_do_not_mutate_default_profile():
    assert (
        with_rules({"price": Euros("M")})["price"]
        != PLAYER_PROFILE["price"]
        == Euros("K")
    )
    assert with_limits({"age": (15, 50)})["age"] == BoundedInteger(
        15, 50, digits=(2, 2)
    )
    with pytest.raises(TypeError):
        PLAYER_PROFILE["price"] = Euros("M")


def test_invalid_rule_config_raises_value_error():
    with pytest.raises(ValueError, match="unit"):
        Euros("k")
    with pytest.raises(ValueError, match="digits"):
        BoundedInteger(0, 1, digits=(1, 10))
    with pytest.raises(ValueError, match="full_name"):
        with_limits({"full_name": (0, 1)})


def test_measure_skips_cast_on_unit_mismatch(spark):
    class StrictMeasure(Measure):
        def _number(self, cell):
            return f"if(endswith({cell}, 'cm'), {super()._number(cell)}, raise_error('cast in vain'))"

    cells_df = spark.range(4).selectExpr(
        "id", "get(array('180cm', '300cm', '75kg', NULL), int(id)) AS cell"
    )
    validated_df = cells_df.repartition(1).selectExpr(
        "id", f"{StrictMeasure('cm', 120, 240).keeps('cell')} AS kept"
    )
    assert support.collect_sorted_rows(validated_df) == [
        (0, True),
        (1, False),
        (2, False),
        (3, None),
    ]
