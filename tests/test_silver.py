import pytest

from filmstrata.operators.schema import NumericCastError, MissingColumnError
from filmstrata.plans import reports, silver
from tests.support import create_df, create_input_df, collect_tuples

URL_WITHOUT_ID = "https://example.org/none"

# Title -> catalog (id, year), ratings rows (link, title, year, rating), expected rows (rating,
# votes, match flag). Catalog rows always have score 5 and 10 votes; ratings rows have 99 votes.
LINK_CASES = {
    "by id": (("tt1", "2010"), [("tt1", "z", "2015", "8")], [(8.0, 99, True)]),
    "by title": ((None, "2010"), [("tt2", "BY TITLE", "2010", "8")], [(8.0, 99, True)]),
    "stale id": (
        ("tt3", "2010"),
        [("tt4", "stale id", "2010", "8")],
        [(5.0, 10, False)],
    ),
    "twice": (
        ("tt5", "2010"),
        [("tt5", "x", "2010", "8"), ("tt5", "y", "2010", "7")],
        [(7.0, 99, True), (8.0, 99, True)],
    ),
    "no link": ((None, "2010"), [(None, "no link", "2010", "8")], [(8.0, 99, False)]),
    "no id": (
        (None, "2010"),
        [(URL_WITHOUT_ID, "no id", "2010", "8")],
        [(8.0, 99, True)],
    ),
    "no year": ((None, None), [("tt6", "no year", None, "8")], [(5.0, 10, False)]),
    "mixed": (("tt7", "2010"), [("tt7", "mixed", "2010", None)], [(5.0, 99, True)]),
}

BASE_RATING = {
    "title": "1. Ferry",
    "year": "2010",
    "duration": "2h",
    "rating": "7",
    "votes": "1K",
    "movie_link": "/tt1/",
    "file_year": 2011,
}


def test_linking_rules(spark):
    listing = {"type": "MOVIE", "imdb_score": "5", "imdb_votes": "10"}
    titles = [
        listing | {"title": title, "imdb_id": movie_id, "release_year": year}
        for title, ((movie_id, year), _, _) in LINK_CASES.items()
    ]
    ratings = [
        {
            "movie_link": link,
            "title": title,
            "year": year,
            "rating": rating,
            "votes": "99",
        }
        for _, rows, _ in LINK_CASES.values()
        for link, title, year, rating in rows
    ]
    credits = create_input_df(spark, "catalog_credits", [])
    movies = silver.silver_movies(
        silver.silver_catalog(
            create_input_df(spark, "catalog_titles", titles), credits
        ),
        silver.silver_ratings(create_input_df(spark, "ratings_merged", ratings)),
    )
    actual_df = movies.select("title", "imdbRating", "imdbVotes", "hasImdbMatch")
    expected = [
        (title, *row) for title, (_, _, rows) in LINK_CASES.items() for row in rows
    ]
    assert sorted(collect_tuples(actual_df)) == sorted(expected)


def test_selects_director_with_lowest_numeric_id(spark):
    people = [
        ("10", "DIRECTOR"),
        ("9", " director"),
        (None, "DIRECTOR"),
        ("1", "ACTOR"),
    ]
    rows = [
        {"id": "tm1", "person_id": person_id, "name": f"P{person_id}", "role": role}
        for person_id, role in people
    ]
    directors = silver.first_directors(create_input_df(spark, "catalog_credits", rows))
    assert collect_tuples(directors) == [("tm1", 9, "P9")]


@pytest.mark.parametrize(
    ("absent", "derived"),
    [
        ("duration", "runtimeMinutes"),
        ("rating", "imdbRating"),
        ("votes", "imdbVotes"),
        ("movie_link", "imdbId"),
    ],
)
def test_missing_optional_column_yields_typed_nulls(spark, absent, derived):
    raw_df = create_input_df(spark, "ratings_merged", [BASE_RATING])
    full_df = silver.silver_ratings(raw_df)
    partial_df = silver.silver_ratings(raw_df.drop(absent))
    assert partial_df.dtypes == full_df.dtypes
    assert [
        name for name, value in partial_df.first().asDict().items() if value is None
    ] == [derived]


@pytest.mark.parametrize("absent", ["title", "year", "release_date"])
def test_missing_required_column_raises(spark, absent):
    with pytest.raises(MissingColumnError):
        silver.silver_ratings(
            create_input_df(spark, "ratings_merged", [BASE_RATING]).drop(absent)
        )


def test_strict_mode_validates_rows_that_cleaning_would_drop(spark):
    raw = silver.RawTables(
        create_input_df(spark, "catalog_titles", [{"release_year": " "}]),
        create_input_df(
            spark, "catalog_credits", [{"person_id": "17.0", "role": "WRITER"}]
        ),
        create_input_df(spark, "ratings_merged", [BASE_RATING]).drop("rating"),
    )
    silver.validate_numeric_columns(raw._replace(credits=raw.credits.limit(0)))
    with pytest.raises(NumericCastError, match="17.0"):
        silver.validate_numeric_columns(raw)


def test_reports_are_sorted(spark):
    rows = [(f"D{i:02}", 5.0, 2000, "R") for i in range(22)]
    rows += [("Busy", rating, None, "NR") for rating in (7.0, 8.0, None)]
    rows += [("Anon", None, 1999, "G"), (None, 9.0, 1999, "NR")]
    schema = (
        "director string, imdbRating double, releaseYear int, ageCertification string"
    )
    gold = create_df(spark, schema, rows[::-1])

    tied_directors = [(f"D{i:02}", 1, 5.0) for i in range(19)]
    assert collect_tuples(reports.top_directors(gold)) == [
        ("Busy", 3, 7.5),
        *tied_directors,
    ]
    assert collect_tuples(reports.titles_per_year(gold)) == [
        (None, 3),
        (1999, 2),
        (2000, 22),
    ]
    assert collect_tuples(reports.certification_counts(gold)) == [
        ("R", 22),
        ("NR", 4),
        ("G", 1),
    ]
