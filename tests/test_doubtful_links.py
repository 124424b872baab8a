from filmstrata.matching.links import find_suspicious_id_links
from tests.support import create_df, collect_tuples

MOVIES_SCHEMA = "titleNorm string, releaseYear int, runtimeMinutes int, imdbId string"


def test_flags_incorrect_ids_and_ignores_title_typos(spark):
    title_pairs = [
        ("night ferry", "the old orchard"),
        ("paper lantern", "paperlantern"),
        ("éclair", "eclaire"),
        ("harbor", "harbor (restored)"),
    ]
    catalog = [(title, 2001, 90, f"tt{i}") for i, (title, _) in enumerate(title_pairs)]
    ratings = [(title, 2010, 95, f"tt{i}") for i, (_, title) in enumerate(title_pairs)]
    suspicious_df = find_suspicious_id_links(
        create_df(spark, MOVIES_SCHEMA, catalog),
        create_df(spark, MOVIES_SCHEMA, ratings),
    )
    assert collect_tuples(suspicious_df) == [
        ("night ferry", 2001, "tt0", 1, 1, "the old orchard")
    ]


def test_placeholder_id_returns_one_row_per_movie(spark):
    movies_df = create_df(
        spark, MOVIES_SCHEMA, [(f"{n}x" * 4, 2001, n, "tt0") for n in range(100, 200)]
    )
    suspicious_df = find_suspicious_id_links(movies_df, movies_df).select(
        "links", "conflicts"
    )
    assert collect_tuples(suspicious_df) == [(100, 99)] * 100
