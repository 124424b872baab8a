import csv
import io

import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import AnalysisException
from pyspark.sql.functions import explode, transform

from filmstrata.functions.csv_text import data_records, header_fields, record_fields
from filmstrata.operators.schema import ColumnCollisionError
from filmstrata.plans.layout import delivery_layout
from filmstrata.quality import files as audits
from filmstrata.sources.csv_files import csv_scan, csv_scan_by_year, read_csv_folder
from filmstrata.sources.sections import find_sections
from tests import support
from tests.support import bag, create_landing_files_df, collect_tuples, write_files

FIELDS = strategies.text('a ,"\\\n\r🎬', max_size=5)
RECORDS = strategies.lists(
    strategies.lists(FIELDS, min_size=1, max_size=4), min_size=20
)


def parse(spark, content):
    records = transform(data_records("content"), record_fields)
    return collect_tuples(
        create_landing_files_df(spark, {"": content}).select(
            header_fields("content"), records
        )
    )[0]


@settings(max_examples=20)
@given(
    records=RECORDS, quoting=strategies.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
)
def test_csv_writer_output_round_trips(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([["h"], *records])
    assert parse(spark, buffer.getvalue()) == (["h"], records)


@pytest.mark.parametrize(
    ("content", "header", "records"),
    [
        ("", [], []),
        ("\ufeff", [], []),
        ("\n\r\n", [], []),
        ("a,b", ["a", "b"], []),
        ('\ufeff\n,"",b\r\n\r\n1,\n\n', ["_c0", "_c1", "b"], [["1", ""]]),
        ('a\n""\n  \n\ufeff', ["a"], [[""], ["  "], ["\ufeff"]]),
        ('a\n5" disk,x\n"\\",y', ["a"], [['5" disk', "x"], ["\\", "y"]]),
    ],
)
def test_parses_edge_cases(spark, content, header, records):
    assert parse(spark, content) == (header, records)


def test_parses_very_long_fields_and_records(spark):
    field = 'say "hi",\n' * 50_000
    content = 'a\n"' + field.replace('"', '""') + '"' + ",x" * 50_000
    assert parse(spark, content)[1] == [[field] + ["x"] * 50_000]


def test_read_csv_folder_returns_relative_paths(spark, tmp_path):
    root = tmp_path / "landing +é%20"
    (root / "drop 1+%/catalog").mkdir(parents=True)
    (root / "drop 1+%/catalog/é.csv").write_bytes(b"a\n\xff")
    (root / "notes.txt").write_text("not read")
    files = collect_tuples(read_csv_folder(spark, str(root)))
    assert files == [("drop 1+%/catalog/é.csv", 0, "a\n\ufffd")]


@settings(max_examples=200)
@given(records=RECORDS, size=strategies.integers(1, 40))
def test_sections_repeat_header_and_cover_each_record_once(records, size):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["a\nb"], *records])
    content = f"\ufeff\n{buffer.getvalue()}".encode()
    sections = [
        (content[:header_end] + content[start:end]).decode("utf-8-sig")
        for header_end, start, end in find_sections(io.BytesIO(content), size)
    ]
    parsed = [list(csv.reader(io.StringIO(text, newline=""))) for text in sections]
    assert all(rows[:2] == [[], ["a\nb"]] for rows in parsed)
    assert [row for rows in parsed for row in rows[2:]] == records


def test_large_file_is_read_in_sections(spark, tmp_path):
    write_files(
        tmp_path,
        {"é 1%/big.csv": "h\n" + '"a\nb"\n' * 100 + "end", "small.csv": "h\nx"},
    )
    files_df = read_csv_folder(spark, str(tmp_path), max_whole_bytes=400)
    with support.settings(spark, {"spark.sql.sources.binaryFile.maxLength": 400}):
        assert max(len(content) for *_, content in collect_tuples(files_df)) < 60
    assert bag(files_df.select("path", explode(data_records("content")))) == {
        ("é 1%/big.csv", '"a\nb"'): 100,
        ("é 1%/big.csv", "end"): 1,
        ("small.csv", "x"): 1,
    }


def test_section_size_is_bounded_with_unterminated_quote():
    content = b'h\n"open\n' + b"record\n" * 1000
    sections = list(find_sections(io.BytesIO(content), 50, max_record_bytes=200))
    assert max(end - start for _, start, end in sections) <= 300
    assert b"".join(content[start:end] for _, start, end in sections) == content[2:]


def test_audits_are_independent_of_file_splitting(spark, tmp_path):
    records = '1,"a\nb"\nshort\n1,2,3\n' * 40
    headers = {2010: "a,b\n", 2011: "b,B\n"}
    for year, header in headers.items():
        write_files(tmp_path, {f"d/ratings/{year}/movies_{year}.csv": header + records})
    layout = delivery_layout(years=list(headers))

    def run_audits(max_whole_bytes):
        files_df = read_csv_folder(spark, str(tmp_path), max_whole_bytes)
        reports = audits.csv_record_audit(files_df), audits.header_names(files_df)
        return [*map(bag, reports), bag(audits.header_drift(files_df, layout))]

    assert run_audits(100) == run_audits(10**6)


def test_csv_scan_pads_short_records_and_truncates_long_records(spark, tmp_path):
    (tmp_path / "f.csv").write_text('Movie Link,2nd\n"a,""b""\nc", x \nshort\n"",2,3\n')
    df = csv_scan(spark, str(tmp_path / "f.csv"))
    assert df.columns == ["Movie_Link", "c_2nd"]
    assert collect_tuples(df) == [('a,"b"\nc', " x "), ("short", None), (None, "2")]


def test_csv_scan_collision_error_includes_both_headers(spark, tmp_path):
    (tmp_path / "f.csv").write_text("a b,A-b\n1,2\n")
    with pytest.raises(ColumnCollisionError, match="'a b' and 'A-b'"):
        csv_scan(spark, str(tmp_path / "f.csv"))


def test_yearly_files_are_unioned_by_column_name(spark, tmp_path):
    for year, content in {2009: "a\n0", 2010: "a,b\n1,2", 2011: "c,B\n3,4"}.items():
        (tmp_path / f"{year}.csv").write_text(content)
    pattern = str(tmp_path / "{year}.csv")
    df = csv_scan_by_year(spark, pattern, [2010, 2011])
    assert df.columns == ["a", "b", "fileYear", "c"]
    assert set(bag(df)) == {("1", "2", 2010, None), (None, "4", 2011, "3")}
    with pytest.raises(AnalysisException, match="2012.csv"):
        csv_scan_by_year(spark, pattern, [2011, 2012])
