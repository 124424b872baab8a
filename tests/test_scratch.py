import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from filmstrata.folders import Folder
from filmstrata.scratch import OverwriteScratchTable, materialize
from tests.support import collect_tuples


def test_rewrite_deletes_only_its_own_previous_version(spark):
    unrelated_df = materialize(spark.range(1))
    scratch_table = OverwriteScratchTable(spark)
    other_scratch_df, _ = OverwriteScratchTable(spark).rewrite(
        spark.range(1), count("id")
    )
    first_df, _ = scratch_table.rewrite(spark.range(3), count("id"))
    old_files = first_df.inputFiles()

    second_df, total = scratch_table.rewrite(
        first_df.selectExpr("id + 1 AS id"), F.sum("id")
    )
    assert (sorted(collect_tuples(second_df)), total) == ([(1,), (2,), (3,)], 6)
    assert {Folder(spark, file).size_in_bytes() for file in old_files} == {None}
    assert collect_tuples(unrelated_df) == collect_tuples(other_scratch_df) == [(0,)]


def test_failed_rewrite_preserves_previous_version(spark):
    scratch_table = OverwriteScratchTable(spark)
    first_df, _ = scratch_table.rewrite(spark.range(1), count("id"))
    with pytest.raises(PySparkException, match="stopped"):
        scratch_table.rewrite(
            first_df.filter("assert_true(id > 0, 'stopped') IS NULL"), count("id")
        )
    assert collect_tuples(first_df) == [(0,)]
