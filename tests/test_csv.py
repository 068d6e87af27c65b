"""Test the CSV dialect, the three readers and the CSV-to-CSV cleaning job. All file contents are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import AnalysisException

from bootroom import clean_csv, clean_delivered_files, read_csv, write_csv
from bootroom.plans.cleaning.deliveries import REPORT_FOLDER
from bootroom.plans.quality.files import audit_files, suggest_rules
from bootroom.sources import csv_folder, delivered_files, large_csv
from bootroom.sources.csv_folder import ROW_ORDER, VERBATIM_OPTIONS, HeaderMismatch
from bootroom.sources.delivered_files import RECORDS_PER_BLOCK, read_cells
from bootroom.sources.large_csv import read_csv_balanced
from tests.support import (
    files,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)

ALPHABET = [
    "a",
    "7",
    " ",
    ",",
    '"',
    '"',
    "\\",
    "\n",
    "\t",
    "#",
    "é",
    "⚽",
    "👟",
    "\ufeff",
    "\u2028",
    "\x00",
]
TRIMMED_CHARS = "".join(map(chr, range(33)))


def random_records(num_records, num_columns, alphabet=ALPHABET):
    rng = random.Random(num_records)
    return [
        ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(num_columns)]
        for _ in range(num_records)
    ]


def to_csv_text(records, line_end="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    return buffer.getvalue()


def write_text_file(directory, text, filename="raw.csv"):
    (directory / filename).write_bytes(text.encode())
    return str(directory / filename)


def read_part_files(directory):
    return [
        part_file.read_bytes().decode() for part_file in sorted(directory.glob("*.csv"))
    ]


def read_in_splits(spark, path, split_bytes):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        return read_csv_balanced(spark, path, large_file_bytes=0).drop(ROW_ORDER)


@pytest.mark.parametrize(
    "read",
    [read_csv, lambda spark, path: read_in_splits(spark, path, 7)],
    ids=["whole", "split"],
)
def test_reads_irregular_headers_and_ragged_records(spark, tmp_path, read):
    text = '\ufeff,a,A,"b.\r\n`c`"\r\n"x ""q"" y","l1\r\nl2",c:\\d,""\r\n\r\n1,2\r\n1,2,3,4,5\r\n5\'9", x '
    df = read(spark, write_text_file(tmp_path, text))
    assert df.columns == ["_c0", "a1", "A2", "b.\n`c`"]
    assert collect_sorted_rows(df) == [
        ("1", "2", None, None),
        ("1", "2", "3", "4"),
        ("5'9\"", " x ", None, None),
        ('x "q" y', "l1\nl2", "c:\\d", None),
    ]


@pytest.mark.parametrize("split_bytes", [61, 1000])
def test_read_result_is_independent_of_split_boundaries(spark, tmp_path, split_bytes):
    records = [
        *random_records(150, 3),
        ["spans many splits", 'looks,"like",records\n' * 30, "plain\n" * 40],
    ]
    for partition_dir in ("year=2020", "year=2021"):
        (tmp_path / partition_dir).mkdir()
        write_text_file(
            tmp_path / partition_dir, to_csv_text([["a", "b", "c"], *records])
        )
    expected = [
        (*(cell or None for cell in record), year)
        for record in records
        for year in ("2020", "2021")
    ]
    assert sorted(
        collect_sorted_rows(read_in_splits(spark, str(tmp_path), split_bytes)), key=repr
    ) == sorted(expected, key=repr)


def test_row_order_is_preserved_across_split_and_unsplit_files(spark, tmp_path):
    for filename, indices in {
        "a.csv": range(3),
        "b.csv": range(3, 500),
        "c.csv": range(500, 505),
    }.items():
        write_text_file(
            tmp_path,
            to_csv_text([["index", "_metadata"], *([i, "x\ny"] for i in indices)]),
            filename,
        )
    df = (
        read_csv_balanced(spark, str(tmp_path), large_file_bytes=1000)
        .orderBy(ROW_ORDER)
        .drop(ROW_ORDER)
    )
    assert df.collect() == [(str(i), "x\ny") for i in range(505)]


@pytest.mark.parametrize("large_file_bytes", [0, 10**9])
@pytest.mark.parametrize(
    ("folder", "text"),
    [
        ("id=007", "note\r\n{}"),
        ("id=007", "id,note\r\n007,{}"),
        ("any/depth", "\ufeffnote,id\r\n{},007"),
    ],
    ids=["named by the folder", "named by both", "plain folders"],
)
def test_reads_partitioned_and_nested_directories(
    spark, tmp_path, folder, text, large_file_bytes
):
    (tmp_path / folder).mkdir(parents=True)
    write_text_file(tmp_path / folder, text.format('"a\r\nb"'))
    assert collect_sorted_rows(
        read_csv_balanced(spark, str(tmp_path), large_file_bytes), "id", "note"
    ) == [("007", "a\nb")]


def test_read_csv_raises_on_header_mismatch(spark, tmp_path):
    write_text_file(tmp_path, "age,potential\n20,60\n", "a.csv")
    assert collect_sorted_rows(read_csv(spark, str(tmp_path)).select("potential")) == [
        ("60",)
    ]
    write_text_file(tmp_path, "potential,age\n61,21\n", "b.csv")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()


# Case name -> (file contents, expected cleaned (pac, sho) rows). None means HeaderMismatch is expected.
EXPORTS = {
    "LF": (["pac,sho\n10,90\n11,91\n"], [(10, 90), (11, 91)]),
    "CRLF": (["pac,sho\r\n10,90\r\n11,91"], [(10, 90), (11, 91)]),
    "CR": (["pac,sho\r10,90\r11,91\r"], [(10, 90), (11, 91)]),
    "a line end per file": (
        ["pac,sho\r1,2", '"pac",sho\r\n3,4', "\n\npac,sho\n5,6", ""],
        [(1, 2), (3, 4), (5, 6)],
    ),
    "swapped names": (["pac,sho\n10,90\n", "sho,pac\n92,12\n"], None),
    "one more name": (["pac,sho\n10,90\n", "pac,sho,pas\n1,2,3\n"], None),
    "blank first name": (
        [",pac,sho\n0,10,90\n", ",pac,sho\r1,11,91"],
        [(10, 90), (11, 91)],
    ),
    "blank and swapped": ([",pac,sho\n0,10,90\n", ",sho,pac\n1,92,12\n"], None),
    "blank in one file": (["x,pac,sho\n0,10,90\n", ",pac,sho\n"], None),
    "repeated names": (
        ["x,x,pac,sho\n,,10,90\n", "x,x,pac,sho\nx,x,pac,sho\n"],
        [(None, None), (10, 90)],
    ),
    "repeated and swapped": (
        ["x,x,pac,sho\n,,10,90\n", "x,x,sho,pac\n,,92,12\n"],
        None,
    ),
    "unclosed quote": (
        ['pac,sho,x\n10,90,a\n11,91,"b\n12,92,c\n', "pac,sho,x\n1,2"],
        [(1, 2), (10, 90), (11, 91)],
    ),
}


@pytest.mark.parametrize("name", EXPORTS)
def test_clean_csv_result_is_independent_of_split_threshold(spark, tmp_path, name):
    contents, expected = EXPORTS[name]
    (tmp_path / "raw").mkdir()
    for i, content in enumerate(contents):
        write_text_file(tmp_path / "raw", content, f"part {i}.csv")

    def run_clean_csv(large_file_bytes):
        paths = str(tmp_path / "raw"), str(tmp_path / f"out-{large_file_bytes}")
        try:
            cleaned_df = clean_csv(spark, *paths, large_file_bytes=large_file_bytes)
        except HeaderMismatch:
            return None, None
        return collect_sorted_rows(cleaned_df, "pac", "sho"), collect_sorted_rows(
            cleaned_df
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9"}):
        unsplit_result = run_clean_csv(None)
        split_result = run_clean_csv(0)
    assert unsplit_result == split_result and unsplit_result[0] == expected


def test_split_and_unsplit_reads_match_on_random_text(spark, tmp_path):
    rng = random.Random(0)
    for i in range(30):
        line_end = ["\n", "\r\n", "\r"][i % 3]
        text = "".join(rng.choices([*ALPHABET, ",", "\n", "\r"], k=400)).replace(
            "\n", line_end
        )
        suffix = ['x",x', 'x",x', 'x","a\nb"', "a\nb,c", "\uffffx"][i % 5]
        write_text_file(tmp_path, f"a,b,c{line_end}{text}{suffix}", f"{i}.csv")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a,b,c\r1,2\r3"))
    assert collect_sorted_rows(
        read_in_splits(spark, str(tmp_path), 250)
    ) == collect_sorted_rows(read_csv(spark, str(tmp_path)))


def test_reads_record_too_large_to_reassemble_from_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_csv, "_EDGE_RECORD_CHARS", 100)
    path = write_text_file(tmp_path, to_csv_text([["a"], ["x\n" * 200], ["y"]]))
    assert collect_sorted_rows(read_in_splits(spark, path, 150)) == [
        ("x\n" * 200,),
        ("y",),
    ]


def test_header_names_are_not_trimmed(spark, tmp_path):
    clean_csv(
        spark,
        write_text_file(tmp_path, " wage,wage,a.b\n junk ,€1K,\t\n"),
        str(tmp_path / "out"),
        single_file=True,
    )
    assert read_part_files(tmp_path / "out") == [' wage,wage,a.b\njunk,1.0,""\n']


def test_reading_many_small_files_does_not_shuffle(spark, tmp_path):
    for i in range(spark.sparkContext.defaultParallelism):
        write_text_file(tmp_path, "age\n20\n", f"{i}.csv")
    assert "Exchange" not in get_executed_plan(read_csv_balanced(spark, str(tmp_path)))


def test_large_files_are_split_regardless_of_file_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_csv, "_NEVER_SPLIT_BYTES", 500)
    file_count = spark.sparkContext.defaultParallelism
    for i in range(file_count):
        write_text_file(tmp_path, "age\n" + "20\n" * 300, f"{i}.csv")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        partition_ids_df = read_csv_balanced(spark, str(tmp_path)).selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = [
            size
            for (size,) in collect_sorted_rows(
                partition_ids_df.groupBy("task").count(), "count"
            )
        ]
    assert sum(partition_sizes) == 300 * file_count and max(partition_sizes) < 200


@pytest.mark.parametrize(("single_file", "sizes"), [(False, [10, 10, 5]), (True, [25])])
def test_write_csv_limits_records_per_file_unless_single_file(
    spark, tmp_path, monkeypatch, single_file, sizes
):
    monkeypatch.setattr(csv_folder, "CELLS_PER_FILE", 20)
    df = spark.range(0, 25, numPartitions=1).selectExpr(
        "string(id) AS id", "'x' AS note"
    )
    write_csv(df, str(tmp_path / "out"), single_file)
    assert [text.count("\n") - 1 for text in read_part_files(tmp_path / "out")] == sizes
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "out"))
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("width", [1, 3])
@pytest.mark.parametrize("single_file", [False, True])
def test_write_read_round_trip(spark, tmp_path, single_file, width):
    records = [
        *random_records(2000, width),
        [None] * width,
        ["long, " * 200_000] * width,
    ]
    df = make_df(
        spark, ", ".join(f"c{i} STRING" for i in range(width)), records
    ).repartition(3)
    write_csv(df, str(tmp_path / "out"), single_file)
    assert len(read_part_files(tmp_path / "out")) == (1 if single_file else 3)
    expected = [
        tuple((cell or "").strip(TRIMMED_CHARS) or None for cell in record)
        for record in records
    ]
    assert sorted(
        collect_sorted_rows(read_csv(spark, str(tmp_path / "out"))), key=repr
    ) == sorted(expected, key=repr)


def test_verbatim_options_preserve_whitespace(spark, tmp_path):
    records = random_records(2000, 2, [*ALPHABET, "\r"])
    write_csv(
        make_df(spark, "a STRING, b STRING", records),
        str(tmp_path / "out"),
        **VERBATIM_OPTIONS,
    )
    expected = [tuple(cell or None for cell in record) for record in records]
    assert sorted(
        collect_sorted_rows(read_csv(spark, str(tmp_path / "out"))), key=repr
    ) == sorted(expected, key=repr)


def test_write_csv_uses_expected_dialect(spark, tmp_path):
    df = make_df(
        spark,
        "a STRING, b STRING",
        [('a "q", b', " c:\\d "), (None, ""), ("a\rb", "  ")],
    )
    write_csv(df, str(tmp_path / "out"), single_file=True)
    assert read_part_files(tmp_path / "out") == [
        'a,b\n"a ""q"", b",c:\\d\n,""\n"a\rb",""\n'
    ]


@pytest.mark.parametrize("large_file_bytes", [0, 10**9])
def test_clean_csv_preserves_record_order_in_single_file(
    spark, tmp_path, caplog, large_file_bytes
):
    raw_csv = "index,wage,joined,team_contract,note\n" + "".join(
        f'{i},€1.5M,"Jul 1, 2004","\n2019 ~ 20x3", n \n' for i in range(300)
    )
    cleaned_df = clean_csv(
        spark,
        write_text_file(tmp_path, raw_csv),
        str(tmp_path / "out"),
        True,
        large_file_bytes=large_file_bytes,
    )
    assert read_part_files(tmp_path / "out") == [
        "index,wage,joined,team_contract,note,team_contract_start,team_contract_end\n"
        + "".join(
            f"{i},1500.0,2004-07-01,2019~20x3,n,2019-01-01,\n" for i in range(300)
        )
    ]
    assert cleaned_df.dtypes[:3] == [
        ("index", "int"),
        ("wage", "float"),
        ("joined", "date"),
    ]
    assert "['note']" in caplog.text


def test_clean_csv_handles_header_only_file_and_extreme_values(spark, tmp_path):
    assert (
        clean_csv(
            spark, write_text_file(tmp_path, "age,id\n"), str(tmp_path / "none")
        ).count()
        == 0
    )
    assert read_part_files(tmp_path / "none") == ["age,id\n"]
    cleaned_df = clean_csv(
        spark,
        write_text_file(tmp_path, f'value,joined\n€{"9" * 50},"Jan 1, 1000"'),
        str(tmp_path / "out"),
    )
    assert [tuple(map(str, row)) for row in collect_sorted_rows(cleaned_df)] == [
        ("inf", "1000-01-01")
    ]


def test_existing_output_path_raises_and_is_not_modified(spark, tmp_path):
    source_path = write_text_file(tmp_path, "age\n20\n")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        clean_csv(spark, source_path, str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        clean_delivered_files(files(spark, "age\n20\n"), str(tmp_path))
    assert [(entry.name, entry.read_text()) for entry in tmp_path.iterdir()] == [
        ("raw.csv", "age\n20\n")
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_cells_parses_multi_block_file(spark, line_end):
    records = [
        *random_records(3 * RECORDS_PER_BLOCK, 2),
        ['"' * 100_000, "x,\n" * 100_000],
    ]
    cells_df = read_cells(files(spark, to_csv_text([["a", "b"], *records], line_end)))
    assert collect_sorted_rows(cells_df, "record_no", "field_no", "cell") == [
        (record_no, field_no, cell or None)
        for record_no, record in enumerate(records, 1)
        for field_no, cell in enumerate(record)
    ]


def test_read_cells_repartitions_oversized_file_without_changing_rows(
    spark, monkeypatch
):
    files_df = files(
        spark,
        to_csv_text([["a", "b"], *random_records(20 * RECORDS_PER_BLOCK, 2)]),
        "a\n1",
        "a",
        None,
    )

    def count_partitions():
        return (
            read_cells(files_df)
            .filter("file_id = 1")
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
        )

    baseline_rows = collect_sorted_rows(read_cells(files_df))
    assert count_partitions() == 1
    monkeypatch.setattr(delivered_files, "OVERSIZED_BYTES", 1000)
    assert (
        count_partitions() > 3
        and collect_sorted_rows(read_cells(files_df)) == baseline_rows
    )


def test_read_cells_handles_very_wide_file(spark):
    cells_df = read_cells(files(spark, "a," * 20_000 + "b\n1"))
    assert collect_sorted_rows(
        cells_df.filter("field_no IN (0, 20000)"), "column_name", "cell"
    ) == [("a0", "1"), ("b", None)]


def test_malformed_files_do_not_affect_others(spark):
    cells_df = read_cells(
        files(
            spark,
            'a,b\n"never closed,1\n2,3',
            "a\r1\r2",
            '"',
            "\ufeff",
            "",
            None,
            "x\n\n\n ok",
        )
    )
    assert collect_sorted_rows(cells_df.filter("file_id > 3")) == [
        (7, 1, 0, "x", " ok")
    ]


def test_each_delivered_file_is_cleaned_using_its_own_header(spark, tmp_path):
    files_df = files(
        spark,
        "age,id,Age ,price\n20,1, 21 ,€2M",
        "id,age,pac,PAC\n2,30,1,2\n3",
        "lonely",
    )
    cleaned_df = clean_delivered_files(files_df, str(tmp_path / "out"))
    assert collect_sorted_rows(cleaned_df, "file_id", "id", "age", "pac", "price") == [
        (1, "1", 20, None, 2000),
        (2, "2", 30, None, None),
        (2, "3", None, None, None),
    ]
    other_cells_df = cleaned_df.filter("record_no = 1").selectExpr(
        "inline(other_cells)"
    )
    assert collect_sorted_rows(other_cells_df) == [
        ("Age ", " 21 "),
        ("PAC3", "2"),
        ("pac2", "1"),
    ]
    report_df = spark.read.parquet(str(tmp_path / "out" / REPORT_FOLDER))
    assert collect_sorted_rows(report_df) == [
        ("Age ", 1, 1, "age"),
        ("PAC3", 1, 2, None),
        ("lonely", 1, 3, None),
        ("pac2", 1, 2, None),
    ]
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_audit_reports_ragged_records_and_duplicate_files(spark):
    ragged_csv = 'a,b\n1\n\n1,2,\n"x\ny",\n""\n'
    assert collect_sorted_rows(
        audit_files(files(spark, ragged_csv, ragged_csv, None, None, "", "", "a"))
    ) == [
        (1, 2, 4, 2, 1, 1, None),
        (2, 2, 4, 2, 1, 1, 1),
        (3, 0, 0, 0, 0, 0, None),
        (4, 0, 0, 0, 0, 0, None),
        (5, 0, 0, 0, 0, 0, None),
        (6, 0, 0, 0, 0, 0, 5),
        (7, 1, 0, 0, 0, 0, None),
    ]


def test_suggests_rule_matching_at_least_80_percent_of_cells(spark):
    files_df = files(
        spark, "x,y,age\n1,1,20\n2,2,\n3,60,\n", "y,x\n70,4\n?,?\n", "unused"
    )
    assert collect_sorted_rows(suggest_rules(files_df)) == [
        ("unused", 0, None, 0),
        ("x", 5, "stars", 4),
        ("y", 5, "rating", 4),
    ]
