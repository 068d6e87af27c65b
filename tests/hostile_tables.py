"""Small raw test tables with hot keys, ties and malformed values. All data is synthetic."""

import csv
import datetime
import io
import random

from pyarrow import parquet

from bootroom import columns
from bootroom.sources.tables import SCHEMAS
from tests.support import make_raw_table, utc

_RATINGS = ["0", "50", "050", "51", "60", "61", "75", "99", "100", "101", "85+2"]
_LINKS = [
    "https://example.com/1.png",
    "https://example.com/2.png",
    "HTTP://localhost:80",
    "http://192.0.2.1?q",
]
_DATES = [
    "Jul 1, 2020",
    "jul 02, 2020",
    "Jul 3, 2020",
    "Dec 31, 1969",
    "Jan 1, 1000",
    "Feb 29, 2021",
    "2020-07-01",
]
_AMOUNTS = ["€0", "€500", "€285K", "€1M", "€1000K", "€1.5M", "€.5K", "€64M", "€999999M"]
_TEAMS = ["Free Agents"] * 4 + [
    "Öl FC",
    "öl fc",
    "O\u0308l FC",
    "Oil FC",
    "👟 FC",
    "\uffff FC",
    "A",
    "ab",
    'a,"b"\\',
]

_VALUES_BY_COLUMN = {
    **dict.fromkeys([*columns.RATINGS, "performance", "def", "shirt_number"], _RATINGS),
    **dict.fromkeys(
        [*columns.TOTALS, "index", "total_performance"],
        ["0", "250", "12.7", "2147483647", "2147483648"],
    ),
    **dict.fromkeys([*columns.STAR_SCORES, "stars"], ["0", "3", "5", "6"]),
    **dict.fromkeys(
        [*columns.WORK_RATES, "work_rate"], ["Low", "LOW", "medium", "High"]
    ),
    **dict.fromkeys([*columns.LINKS, "url"], _LINKS),
    **dict.fromkeys([*columns.DATES, "date", "team_contract_end"], _DATES),
    **dict.fromkeys([*columns.AMOUNTS, "price"], _AMOUNTS),
    **dict.fromkeys(["team_name", "short_name", "trim", "remarks"], _TEAMS),
    "id": ["7"] * 40 + ["007", "7\n", "7\u2028", *map(str, range(80))],
    "update_version": ["200001"] * 3
    + ["200002", "210001", "210001\n", "220001", "000009", "220001\u2028"],
    "full_name": [f"{name} {number}" for name in ("Éa", "ÉA") for number in range(150)],
    "age": ["15", "16", "20", "21", "65"],
    "height": ["120cm", "170.015cm", "183cm", "240.001cm", "5'9\""],
    "weight": ["40kg", "78.5kg", "116kg", "159lbs"],
    "preferred_foot": ["Left", "LEFT", "right"],
    "best_position": ["GK", "gk", "ST", "Cb", "CAM"],
    "team_contract": ["\n2019 ~ 2023", '"2025~2020"', "2004~", "~ 2023", "Free"],
    "pass_accuracy": ["87.5%", "100%", "101%"],
    "country": ["North", "South"],
    "league": ["First", "Second"],
}
_TIMESTAMPS = [
    None,
    utc(1969, 12, 31, 23),
    utc(2020, 7, 1, 23, 59, 59, 999999),
    utc(2020, 7, 2),
    utc(2020, 7, 2, 12),
]
_NOISE_CHARS = ' \t\n\x0b\xa0.0-+~"€K９'


def write_hostile_tables(spark, folder):
    rng = random.Random(1)

    def random_value(column):
        text = rng.choice(_VALUES_BY_COLUMN.get(column, _RATINGS))
        sample = rng.random()
        if sample < 0.05:
            return rng.choice([None, None, "", "  "])
        if sample < 0.12:
            position = rng.choice([0, len(text), rng.randint(0, len(text))])
            return text[:position] + rng.choice(_NOISE_CHARS) + text[position:]
        return text

    def random_record():
        load_date = datetime.date(2020, 1, rng.choice([1, 1, 2, 3]))
        return {
            **{name: random_value(name) for name in _VALUES_BY_COLUMN},
            "scraped_at": rng.choice(_TIMESTAMPS),
            "load_date": load_date,
        }

    def random_csv():
        header = rng.choices(
            [*_VALUES_BY_COLUMN, "", "", "AGE", " wage", "a,b", "a`b"],
            k=rng.randint(2, 25),
        )
        csv_rows = [
            [random_value(name) for name in [*header, "x"][: rng.randint(2, 40)]]
            for _ in range(rng.randrange(9))
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
            [header, *csv_rows, []]
        )
        return rng.choice(["", "\ufeff"]) + buffer.getvalue()

    valid_rows = [
        {"load_date": datetime.date(2021, 1, 1), "id": "1", "update_version": "230001"}
    ]
    updates = [{**random_record(), "update_id": update_id} for update_id in range(200)]
    file_contents = [None, "", *(random_csv() for _ in range(25))]
    tables = {
        "player_rows": [random_record() for _ in range(900)] + valid_rows,
        "player_updates": rng.choices(updates + updates[:1] * 100, k=400),
        "player_files": [
            {"content": text} for text in rng.choices(file_contents, k=50)
        ],
        "scout_sheets": [random_record() for _ in range(300)],
        "team_pages": [random_record() for _ in range(15)],
    }
    for table_name, rows in tables.items():
        _write_parquet(make_raw_table(spark, table_name, rows), folder, table_name)


def write_empty_tables(spark, folder):
    for table_name in SCHEMAS:
        _write_parquet(make_raw_table(spark, table_name, []), folder, table_name)


def write_null_tables(spark, folder):
    for table_name in SCHEMAS:
        _write_parquet(make_raw_table(spark, table_name, [{}, {}]), folder, table_name)


def _write_parquet(df, folder, table_name):
    parquet.write_table(df.toArrow(), folder / f"{table_name}.parquet")


WRITERS = {
    "hostile": write_hostile_tables,
    "empty": write_empty_tables,
    "nulls": write_null_tables,
}
