from collections import Counter

from filmstrata.plans import bronze
from filmstrata.plans.layout import delivery_layout
from tests.support import bag, create_landing_files_df, collect_tuples, write_files

LAYOUT = delivery_layout(years=[2010, 2011])


def test_stores_extra_columns_and_lineage(spark, warehouse):
    files = {
        "a/catalog/credits.csv": "person-id,ID,Fee ($),source\n 1 ,tm1,5,agency\n",
        "b/catalog/credits.csv": "role,fee_\nACTOR,6\n",
    }
    for _ in range(2):
        bronze.load_deliveries(
            warehouse, create_landing_files_df(spark, files), [LAYOUT.credits]
        )
    credits_df = warehouse.read("bronze.catalog_credits_raw")

    assert credits_df.columns[4:] == [
        "Fee_",
        "file__source",
        "ingestionDate",
        "source",
        "fileName",
    ]
    assert bag(credits_df.drop("ingestionDate", "source")) == Counter(
        [
            (" 1 ", "tm1", None, None, "5", "agency", "a/catalog/credits.csv"),
            (None, None, None, "ACTOR", "6", None, "b/catalog/credits.csv"),
        ]
    )
    assert bag(credits_df.select("source")) == {("catalog_credits_csv",): 2}
    assert credits_df.filter("ingestionDate <= current_timestamp()").count() == 2
    assert len(credits_df.inputFiles()) == 1


def test_invalid_file_rejects_only_its_family_within_its_delivery(spark, warehouse):
    files = {
        "whole/ratings/2010/movies_2010.csv": "Title,year\nKept,1999\n",
        "whole/ratings/2011/movies_2011.csv": "",
        "whole/ratings/2011/movies_2010.csv": "Title\nStray\n",
        "gap/ratings/2010/movies_2010.csv": "Title\nLost\n",
        "gap/catalog/titles.csv": "id\ntm1\n",
        "clash/ratings/2010/movies_2010.csv": "Title\nLost\n",
        "clash/ratings/2011/movies_2011.csv": "Movie Link,Title,movie-link\n",
    }
    rejections_df = bronze.load_deliveries(
        warehouse, create_landing_files_df(spark, files), LAYOUT
    )

    assert sorted(collect_tuples(rejections_df.drop("family", "delivery"))) == [
        (
            "clash/ratings/2011/movies_2011.csv",
            "clashing_headers",
            '["Movie Link","movie-link"]',
        ),
        ("gap/ratings/2011/movies_2011.csv", "missing_file", None),
    ]
    assert bag(warehouse.read(bronze.REJECTIONS_TABLE)) == bag(rejections_df)
    listing_df = warehouse.read(LAYOUT.listing.table)
    assert collect_tuples(listing_df.select("Title", "year", "fileYear")) == [
        ("Kept", "1999", 2010)
    ]
    assert [count for _, count in collect_tuples(bronze.row_counts(warehouse))] == [
        1,
        0,
        1,
        0,
        0,
    ]


def test_delivery_exceeding_max_columns_does_not_block_others(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(bronze, "MAX_COLUMNS", 5)
    files = {
        "junk/catalog/credits.csv": "1,2,3,4,5,id\n",
        "b/catalog/credits.csv": "id,fee\ntm1,5",
    }
    rejections_df = bronze.load_deliveries(
        warehouse, create_landing_files_df(spark, files), [LAYOUT.credits]
    )
    assert collect_tuples(rejections_df.select("delivery", "reason")) == [
        ("junk", "too_many_columns")
    ]
    credits_df = warehouse.read(LAYOUT.credits.table).drop(
        "ingestionDate", "source", "fileName"
    )
    assert collect_tuples(credits_df) == [(None, "tm1", None, None, "5")]


def test_single_delivery_preserves_source_column_names(spark, warehouse, tmp_path):
    files = {
        "catalog/titles.csv": "ID\ntm1\n",
        "catalog/credits.csv": "personId,source\n7,5\n",
    }
    files |= dict.fromkeys(LAYOUT.merged.files, "Title\nFerry\n")
    write_files(tmp_path, files)
    bronze.load_folder(warehouse, str(tmp_path), [*LAYOUT.catalog, LAYOUT.merged])

    lineage_df = warehouse.read(LAYOUT.merged.table).select("fileName", "fileYear")
    expected = {
        f"{tmp_path.name}/{path}": year for path, year in LAYOUT.merged.files.items()
    }
    assert dict(collect_tuples(lineage_df)) == expected
    credits_df = warehouse.read(LAYOUT.credits.table).select(
        "personId", "file__source", "source"
    )
    assert collect_tuples(credits_df) == [("7", "5", "catalog_credits_csv")]
    assert collect_tuples(bronze.read_raw_tables(warehouse, LAYOUT).credits) == [
        ("7", None, None, None)
    ]
