"""Tests for archive extraction and landing. All malicious and corrupt archives are synthetic."""

import hashlib
import io
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from filmstrata.plans import bronze, queries
from filmstrata.plans.landing import LandingArea
from filmstrata.plans.layout import LAYOUT
from filmstrata.sources.archives import archive_extract, read_archives
from filmstrata.sources.tables import read_table
from filmstrata.sources.unzip import ArchiveExtractor
from tests.support import (
    bag,
    run_duckdb_sql,
    create_df,
    create_input_df,
    sample_dir,
    collect_tuples,
    to_zip_bytes,
)


def archives(spark, *contents):
    return create_df(
        spark, "archive_id bigint, content binary", enumerate(contents, start=1)
    )


def read_files(folder):
    paths = (path for path in folder.rglob("*") if "_manifests" not in path.parts)
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in paths
        if path.is_file()
    }


def accepted_row(archive_id, member, path, data):
    return archive_id, member, "ok", path, len(data), hashlib.sha256(data).hexdigest()


def rejected_row(archive_id, member, status):
    return archive_id, member, status, None, None, None


@pytest.mark.parametrize("bytes_per_task", [2**30, 1], ids=["whole", "in parts"])
def test_extracts_only_valid_members_without_leftover_files(
    spark, tmp_path, bytes_per_task
):
    mixed_members = [("top/", ""), ("top/a", "old"), ("top/a", "new")]
    mixed_members += [("top/x/bad", "GOOD"), ("top/0.gz", "")]
    unsafe_members = [("../up", "!"), ("/etc/up", "!"), ("top/../../up", "!")]
    deep_path = "folder---/" * 310 + "file"
    conflicting_members = [
        ("x/y", "0"),
        ("x//y", "1"),
        ("x", "2"),
        ("z", "GOOD"),
        ("z/in", "3"),
    ]
    contents = [
        to_zip_bytes(mixed_members + unsafe_members).replace(b"GOOD", b"EVIL"),
        to_zip_bytes([("one/a", "1"), ("two/a", "2")]),
        to_zip_bytes(
            [("./a", "0"), ("a", "1"), ("a/b", "2"), ("n" * 300, "4"), (deep_path, "5")]
        ),
        to_zip_bytes([("folder/", "")]),
        b"not an archive",
        to_zip_bytes(conflicting_members).replace(b"GOOD", b"EVIL"),
    ]
    manifest = archive_extract(
        archives(spark, *contents), str(tmp_path / "in box"), bytes_per_task
    )

    assert bag(manifest) == Counter(
        [
            accepted_row(1, "top/a", "a", b"new"),
            accepted_row(1, "top/0.gz", "0.gz", b""),
            rejected_row(1, "top/x/bad", "corrupt"),
            *(rejected_row(1, name, "unsafe") for name, _ in unsafe_members),
            accepted_row(2, "one/a", "one/a", b"1"),
            accepted_row(2, "two/a", "two/a", b"2"),
            accepted_row(3, "a", "a", b"1"),
            *(rejected_row(3, name, "unsafe") for name in ("a/b", "n" * 300)),
            accepted_row(3, deep_path, deep_path, b"5"),
            rejected_row(4, None, "empty"),
            rejected_row(5, None, "unreadable"),
            accepted_row(6, "x//y", "x//y", b"1"),
            rejected_row(6, "x", "unsafe"),
            rejected_row(6, "z", "corrupt"),
            accepted_row(6, "z/in", "z/in", b"3"),
        ]
    )
    expected = {
        "1/a": b"new",
        "1/0.gz": b"",
        "2/one/a": b"1",
        "2/two/a": b"2",
        "3/a": b"1",
    }
    expected |= {f"3/{deep_path}": b"5", "6/x/y": b"1", "6/z/in": b"3"}
    assert read_files(tmp_path) == {
        f"in box/{path}": data for path, data in expected.items()
    }


@pytest.mark.parametrize("bytes_per_task", [2**30, 1], ids=["whole", "in parts"])
def test_reads_archives_from_zip_files(spark, tmp_path, bytes_per_task):
    valid_zip = to_zip_bytes([("a", "1"), ("b", "GOOD")])
    contents = {
        "é 1%.zip": valid_zip.replace(b"GOOD", b"EVIL"),
        "cut.zip": valid_zip[:9],
        "a.txt": valid_zip,
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    archives_df = read_archives(spark, str(tmp_path))
    manifest = archive_extract(archives_df, str(tmp_path / "landing"), bytes_per_task)
    statuses = dict(collect_tuples(manifest.select("member", "status")))
    assert statuses == {"a": "ok", "b": "corrupt", None: "unreadable"}


def test_special_member_names_do_not_break_bronze_load(spark, warehouse):
    names = [
        "a: b.csv",
        "c:d/e.csv",
        "[*]{.csv",
        "new\nline.csv",
        "a\\b.csv",
        "k=v/%zz.csv",
    ]
    names += ["_spark_metadata/0", "v1/_SUCCESS", "catalog/.titles.csv.crc"]
    members = [("catalog/titles.csv", "id\ntm1"), *((name, "id\nx") for name in names)]
    area = LandingArea.of(warehouse)
    area.land(archives(spark, to_zip_bytes(members)))
    bronze.load_deliveries(warehouse, area.files(), [LAYOUT.titles])
    assert collect_tuples(warehouse.read(LAYOUT.titles.table).select("id")) == [
        ("tm1",)
    ]
    assert warehouse.tables() == [bronze.REJECTIONS_TABLE, LAYOUT.titles.table]


def test_extraction_tasks_are_idempotent(tmp_path):
    content = to_zip_bytes([("a", "1"), ("b", "2")])
    batches = [pa.record_batch({"archive_id": [1], "content": [content]})]
    folders = (tmp_path.as_uri(), (tmp_path / "_staging").as_uri())
    extractor = ArchiveExtractor(*folders, 2**30)
    multipart_extractor = ArchiveExtractor(*folders, 1)
    for _ in range(2):
        list(extractor.start(batches))
    assert read_files(tmp_path / "1") == {"a": b"1", "b": b"2"}

    plan = pa.Table.from_batches(multipart_extractor.start(batches))
    for part in (0, 1, 0):
        multipart_extractor.unpack_part(plan.slice(part, 1))
    for _ in range(2):
        multipart_extractor.publish(1, plan["tree"][0].as_py(), has_files=True)
    assert read_files(tmp_path / "1") == {"a": b"1", "b": b"2"}


def test_extracts_sample_archives_byte_for_byte(spark, tmp_path):
    archives_df = read_table(spark, sample_dir("sf0.01"), "landing_archives")
    contents = dict(collect_tuples(archives_df.select("archive_id", "content")))
    manifest = archive_extract(archives_df, str(tmp_path)).collect()

    assert {row.archiveId for row in manifest} == set(contents)
    expected = {}
    for row in (row for row in manifest if row.status == "ok"):
        data = zipfile.ZipFile(io.BytesIO(contents[row.archiveId])).read(row.member)
        assert tuple(row) == accepted_row(row.archiveId, row.member, row.path, data)
        expected[f"{row.archiveId}/{row.path}"] = data
    assert read_files(tmp_path) == expected


def test_restart_skips_loaded_archives_and_discards_partial_output(spark, tmp_path):
    readable_zip = to_zip_bytes(
        [("top/a.csv", "id"), ("top/none.csv", ""), ("../up", "!")]
    )
    archives_df = archives(spark, readable_zip, readable_zip, b"cut off", readable_zip)
    for archive_id in (1, 2, 3):
        (tmp_path / str(archive_id)).mkdir()
        (tmp_path / str(archive_id) / "left.csv").write_text("earlier")
    entries = [(1, 1, "loaded"), (2, 1, "failed"), (3, 2, "started"), (3, 2, "started")]
    entries += [(4, 2, "started"), (5, 4, "LOADED"), (6, 99, "started")]
    columns = ("entry_id", "archive_id", "status")
    log_df = create_input_df(
        spark, "load_log", (dict(zip(columns, row, strict=True)) for row in entries)
    )
    area = LandingArea(spark, str(tmp_path))

    assert sorted(collect_tuples(area.land_pending(archives_df, log_df))) == [
        (2, 2, 2, 2, 1, "loaded"),
        (3, 0, 0, 0, 0, "failed"),
        (4, 0, 2, 2, 1, "loaded"),
    ]
    new_files = {"2/a.csv": "id", "2/none.csv": "", "4/a.csv": "id", "4/none.csv": ""}
    assert (
        dict(collect_tuples(area.files().drop("section")))
        == {"1/left.csv": "earlier"} | new_files
    )
    assert not (tmp_path / "3").exists()
    assert collect_tuples(area.land_pending(archives_df, log_df)) == [
        (3, 1, 0, 0, 0, "failed")
    ]


def test_archive_is_not_logged_as_loaded_on_storage_failure(spark, tmp_path):
    (tmp_path / "_staging").write_text("a file where a folder is needed")
    area = LandingArea(spark, str(tmp_path))
    with pytest.raises(Exception, match="_staging"):
        area.land_pending(archives(spark, to_zip_bytes([("a", "1")])))
    assert collect_tuples(area.log().select("archive_id", "status")) == [(1, "started")]


def test_resume_summary_matches_load_log_and_manifest(spark, data_dir):
    pending_sql = """
        SELECT archive_id, count(DISTINCT entry_id) FILTER (status = 'started')
        FROM landing_archives LEFT JOIN load_log USING (archive_id)
        GROUP BY archive_id HAVING count(*) FILTER (status = 'loaded') = 0
    """
    manifest = queries.land_archives(spark, data_dir).collect()
    expected = []
    for archive_id, attempts in run_duckdb_sql(data_dir, pending_sql).fetchall():
        members = [
            row for row in manifest if row.archiveId == archive_id and row.member
        ]
        sizes = [row.bytes for row in members if row.status == "ok"]
        totals = len(sizes), sum(sizes), len(members) - len(sizes)
        expected.append(
            (archive_id, attempts, *totals, "loaded" if sizes else "failed")
        )
    assert bag(queries.land_archives_resume(spark, data_dir)) == Counter(expected)
