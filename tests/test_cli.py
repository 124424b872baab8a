import re
from pathlib import Path

import pytest

from filmstrata.cli import main, discover_queries
from filmstrata.plans.bronze import InvalidDeliveryError
from filmstrata.plans.reconciliation import DELIVERIES_TABLE
from filmstrata.sources.warehouse import PREFIX_SETTING, ROOT_SETTING, Warehouse
from tests.support import (
    sample_dir,
    settings,
    collect_tuples,
    write_files,
    to_zip_bytes,
)

DELIVERY = {
    "shop/titles.csv": (
        "id,title,type,description,release_year,age_certification,runtime,genres,"
        "production_countries,imdb_id,imdb_score,imdb_votes,tmdb_popularity,tmdb_score\n"
        'tm1,1. Ferry,MOVIE,"At sea,\nagain",2019,pg13,95,[],[],tt1,5.0,10,1.5,6\n'
    ),
    "shop/credits.csv": "person_id,id,name,role\n7,tm1,Ada,DIRECTOR\n",
    "site/2019/top_2019.csv": "Title\nFerry\n",
    "site/2019/advanced_movies_details_2019.csv": "",
    "site/2019/merged_movies_data_2019.csv": (
        "Title,Year,release_date,Rating,Movie Link\nFerry,2019,,8.5,/title/tt1/\n"
    ),
}
LAYOUT_ARGS = "--catalog-folder shop --ratings-folder site --listing-name top --first-year 2019".split()


def write_delivery(folder):
    write_files(folder, DELIVERY)
    (folder / "all.zip").write_bytes(
        to_zip_bytes((f"raw/{p}", text) for p, text in DELIVERY.items())
    )
    return str(folder)


@pytest.mark.parametrize("source", ["delivery", "archives"])
def test_sql_command_queries_refreshed_warehouse(spark, tmp_path, capsys, source):
    root = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "answer")
    options = [
        f"--{source}",
        write_delivery(tmp_path / "in"),
        *LAYOUT_ARGS,
        "--last-year",
        "2019",
    ]
    main(["refresh", root, "--prefix", f"{source}_", "--strict", *options])
    assert re.search(r"gold.movies +\|1 ", capsys.readouterr().out)

    query = (
        f"SELECT title, decade, director, imdbRating FROM asked_{source}_gold.movies"
    )
    main(["sql", root, query, "--prefix", f"asked_{source}_", "--output", output_dir])
    assert collect_tuples(spark.read.parquet(output_dir)) == [
        ("Ferry", 2010, "Ada", 8.5)
    ]


def test_refresh_loads_new_archive_incrementally(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    landing_dir = write_delivery(tmp_path / "in")
    command = [
        "refresh",
        root,
        "--prefix",
        "add_",
        "--add",
        landing_dir,
        *LAYOUT_ARGS,
        "--last-year",
        "2019",
    ]
    main(command)
    new_files = [
        ("raw/shop/credits.csv", "person_id,id,name,role\n1,tm1,Bo,DIRECTOR\n")
    ]
    (tmp_path / "in/later.zip").write_bytes(to_zip_bytes(new_files))
    main(command)
    assert collect_tuples(spark.table("add_reports.top_directors")) == [("Bo", 1, 8.5)]
    assert spark.table("add_bronze.catalog_credits_raw").count() == 2


def test_single_delivery_with_missing_year_fails_before_writing(spark, tmp_path):
    options = [
        "--delivery",
        write_delivery(tmp_path / "in"),
        *LAYOUT_ARGS,
        "--last-year",
        "2020",
    ]
    with pytest.raises(InvalidDeliveryError, match="top_2020.csv"):
        main(["refresh", str(tmp_path / "warehouse"), *options])
    assert not (tmp_path / "warehouse").exists()


def test_incomplete_delivery_supports_reconciliation_copy_and_report(
    spark, tmp_path, capsys
):
    root, copy_root, output_dir = (
        str(tmp_path / name) for name in ("warehouse", "copy", "answers")
    )
    options = [
        "--delivery",
        write_delivery(tmp_path / "in"),
        *LAYOUT_ARGS,
        "--last-year",
        "2020",
    ]
    main(
        ["refresh", root, "--prefix", "gaps_", "--lenient", "--format", "orc", *options]
    )
    assert sorted(collect_tuples(Warehouse(spark, root).read(DELIVERIES_TABLE))) == [
        ("in", "credits", 1, 1, 1, 0, "loaded"),
        ("in", "details", 1, 0, 0, 0, "incomplete"),
        ("in", "listing", 1, 1, 0, 1, "incomplete"),
        ("in", "merged", 1, 1, 0, 1, "incomplete"),
        ("in", "titles", 1, 1, 1, 0, "loaded"),
    ]

    main(["copy", copy_root, "--source", root, "--prefix", "gaps_"])
    assert (
        len(
            re.findall(
                r"gold.movies +\|(orc|parquet) +\|1 +\|0", capsys.readouterr().out
            )
        )
        == 2
    )
    assert spark.table("gaps_gold.movies").first().director == "Ada"
    main(["report", copy_root, "--output", output_dir])
    assert collect_tuples(spark.read.parquet(f"{output_dir}/top_directors")) == [
        ("Ada", 1, 5.0)
    ]
    assert spark.read.parquet(f"{output_dir}/preview").count() == 1


def test_queries_are_listed_and_run_by_name(spark, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    main(["query", "certification_codes", sample_dir("sf0.001"), "--rows", "99"])
    assert "PG-13" in capsys.readouterr().out


def test_query_on_persistent_warehouse_resumes_from_previous_run(
    spark, tmp_path, awkward_dir
):
    command = ["query", "land_archives_resume", awkward_dir, "--prefix", "lasting_"]
    command += ["--warehouse", str(tmp_path / "warehouse")]
    outcomes = []
    with settings(spark, {ROOT_SETTING: "", PREFIX_SETTING: ""}):
        for run in ("first", "second"):
            main([*command, "--output", str(tmp_path / run)])
            outcomes.append(
                set(
                    collect_tuples(
                        spark.read.parquet(str(tmp_path / run)).select("outcome")
                    )
                )
            )
    assert outcomes == [{("loaded",), ("failed",)}, {("failed",)}]


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"`{name}`" not in query_docs] == []
