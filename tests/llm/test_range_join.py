import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from filmstrata.llm import queries, range_join, statements
from filmstrata.llm.tables import SCHEMAS
from tests.llm import brute_force
from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import bag, create_df, collect_tuples

INVALID_VECTORS = [
    None,
    [0.0] * 3,
    [1.0, None, 1.0],
    [math.nan, 1.0, 1.0],
    [math.inf, 1.0, 1.0],
]


def embeddings(spark, extra_vectors=()):
    """Create a DataFrame of random vectors, a dense cluster, duplicates and invalid vectors."""
    rng = random.Random(7)
    vectors = [[rng.gauss(0, 1) for _ in range(3)] for _ in range(300)]
    vectors += [[rng.gauss(1, 0.03) for _ in range(3)] for _ in range(150)]
    vectors += [*vectors[:40], *INVALID_VECTORS * 2, *extra_vectors]
    rows = [
        (n, vector, rng.choice([1, 1, 1, 2, None])) for n, vector in enumerate(vectors)
    ]
    return create_df(spark, SCHEMAS["embeddings"], rows)


@pytest.mark.parametrize(("threshold", "max_pivots"), [(0.99, 100), (0.9, 2)])
def test_edge_case_rows_match_brute_force_with_many_cells_or_tiles(
    spark, threshold, max_pivots
):
    embeddings_df = embeddings(
        spark, [[], [1.0], [2.0], [3.0], [1e-30, 1e-30], [1e30, 1e30]]
    )
    expected = brute_force.find_similar_vectors(
        collect_tuples(embeddings_df), threshold
    )
    null_id_df = create_df(spark, SCHEMAS["embeddings"], [(None, [1.0, 1.0, 1.0], 1)])
    input_df = with_conflicting_columns(
        embeddings_df.union(embeddings_df.filter("vec_id < 2")).union(null_id_df)
    )
    result_df = range_join.similar_vectors(
        input_df, threshold, cell_size=25, max_pivots=max_pivots
    )
    assert bag(result_df) == Counter([*expected, *expected[:2], (None, 0, None, True)])


def test_query_matches_reference_sql(spark, tmp_path):
    pq.write_table(embeddings(spark).toArrow(), tmp_path / "embeddings.parquet")
    actual = sorted(collect_tuples(queries.similar_embeddings(spark, str(tmp_path))))
    assert actual == run_reference_sql(statements.SIMILAR_EMBEDDINGS, str(tmp_path))


def test_empty_input_returns_no_rows(spark):
    assert range_join.similar_vectors(embeddings(spark).limit(0), 0.9).count() == 0
