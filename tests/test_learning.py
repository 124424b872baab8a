"""Test that the models outperform naive baselines on the holdout set without label leakage."""

import math
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import expr

from filmstrata.learning import labels, linkage, queries, scores
from filmstrata.plans import silver
from filmstrata.plans.views import catalog_view, ratings_view, raw_view
from filmstrata.scratch import materialize
from tests.awkward_tables import generate_edge_case_tables
from tests.learnable_tables import generate_training_tables
from tests.support import (
    add_input_file,
    assert_same_rows,
    bag,
    run_duckdb_sql,
    create_df,
    create_input_df,
    sample_dir,
    collect_tuples,
)


@pytest.fixture(scope="module", params=["sample", "made up"])
def sample(request, tmp_path_factory):
    """Return a directory of sample tables, or of synthetic training data mixed with edge cases."""
    if request.param == "sample":
        return sample_dir("sf0.01")
    folder = tmp_path_factory.mktemp("learnable")
    for table, rows in generate_training_tables().items():
        add_input_file(folder, table, rows + generate_edge_case_tables()[table][:150])
    return str(folder)


@pytest.fixture(scope="module")
def catalog(spark, sample):
    return materialize(catalog_view(spark, sample))


def is_held_out(movie):
    return movie.releaseYear is not None and movie.releaseYear % 5 == 0


def held_out(predictions):
    rows = predictions.filter("split = 'holdout'").collect()
    assert len(rows) >= 200
    return rows


def with_corrupted_labels(catalog, column, has_label_sql, replacement_sql):
    corrupted_sql = (
        f"if(releaseYear % 5 = 0 AND {has_label_sql}, {replacement_sql}, {column})"
    )
    return catalog.withColumn(column, expr(corrupted_sql))


def test_score_model_beats_baseline_without_leakage(spark, sample, catalog):
    directors = silver.first_directors(raw_view(spark, sample).credits)
    predictions = queries.predict_missing_scores(spark, sample)
    labelled_rows = catalog.filter("imdbScore BETWEEN 0 AND 10").collect()
    mean = fmean(movie.imdbScore for movie in labelled_rows if not is_held_out(movie))
    rows = held_out(predictions)
    rmse = math.sqrt(fmean((row.predictedScore - row.imdbScore) ** 2 for row in rows))
    assert rmse <= 0.8 * math.sqrt(fmean((mean - row.imdbScore) ** 2 for row in rows))

    corrupted_df = with_corrupted_labels(
        catalog, "imdbScore", "imdbScore BETWEEN 0 AND 10", "0.5D"
    )
    rerun_df = scores.predict_scores(corrupted_df, directors)
    assert_same_rows(
        collect_tuples(rerun_df.drop("imdbScore")),
        collect_tuples(predictions.drop("imdbScore")),
    )


def test_certification_model_beats_baseline_without_leakage(spark, sample, catalog):
    predictions = queries.predict_certifications(spark, sample)
    is_rated_sql = f"ageCertification NOT IN {labels.UNRATED}"
    training_rows = [
        movie
        for movie in catalog.filter(is_rated_sql).collect()
        if not is_held_out(movie)
    ]
    [(majority_class, _)] = Counter(
        movie.ageCertification for movie in training_rows
    ).most_common(1)
    rows = held_out(predictions)
    accuracy = fmean(row.predictedCertification == row.ageCertification for row in rows)
    assert accuracy >= 0.1 + fmean(
        majority_class == row.ageCertification for row in rows
    )

    corrupted_df = with_corrupted_labels(
        catalog, "ageCertification", is_rated_sql, "'X'"
    )
    rerun_df = labels.predict_certifications(corrupted_df)
    assert bag(rerun_df.drop("ageCertification")) == bag(
        predictions.drop("ageCertification")
    )


def test_genre_model_beats_baseline_without_leakage(spark, sample, catalog):
    predictions = queries.predict_genres(spark, sample)
    training_sql = """
        SELECT unnest(genreList) FROM ${movie_lists} WHERE coalesce(releaseYear % 5, 1) <> 0
    """
    [((majority_class,), _)] = Counter(
        run_duckdb_sql(sample, training_sql).fetchall()
    ).most_common(1)
    rows = held_out(predictions)
    accuracy = fmean(f"'{row.predictedGenre}'" in row.genres for row in rows)
    assert accuracy >= 0.25 + fmean(f"'{majority_class}'" in row.genres for row in rows)

    corrupted_df = with_corrupted_labels(
        catalog, "genres", "genres RLIKE \"'[a-z]+'\"", "\"['x']\""
    )
    assert bag(labels.predict_genres(corrupted_df).drop("genres")) == bag(
        predictions.drop("genres")
    )


def test_genre_model_handles_many_classes_and_large_vocabulary(spark):
    def make_movie_row(year, genre):
        description = " ".join(
            f"w{genre}x{word}" for word in range(120 if year % 5 else 2)
        )
        return f"m{genre}", year, f"['g{genre}']", f"the {description}"

    rows = [
        make_movie_row(year, genre) for year in (2000, 2001) for genre in range(600)
    ]
    schema = "titleNorm string, releaseYear int, genres string, description string"
    predictions = held_out(labels.predict_genres(create_df(spark, schema, rows)))
    assert [row.genres for row in predictions] == [
        f"['{r.predictedGenre}']" for r in predictions
    ]


def test_linkage_prefers_runtime_match_over_votes_for_ambiguous_titles(spark):
    titles, ratings = [], []
    for i in range(20):
        name = chr(ord("a") + i) * 9
        listing = {
            "title": name,
            "type": "MOVIE",
            "release_year": "2001",
            "runtime": "90",
        }
        titles.append(listing | {"imdb_id": f"tt{i}1" if i else None})
        for suffix, minutes, votes in (("!", "90", "1"), ("?", "150", "900")):
            rating = {
                "title": name + suffix,
                "year": "2001",
                "duration": minutes,
                "votes": votes,
            }
            ratings.append(rating | {"movie_link": f"tt{i}{votes}", "file_year": 2020})
    catalog_df = silver.catalog_movies(create_input_df(spark, "catalog_titles", titles))
    ratings_df = silver.silver_ratings(
        create_input_df(spark, "ratings_merged", ratings)
    )
    [proposal] = linkage.propose_links(catalog_df, ratings_df).collect()
    assert proposal.matchedTitleNorm == "aaaaaaaaa!"


def test_linkage_does_not_materialize_candidate_pairs(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(result := materialize(df))
        return result

    monkeypatch.setattr(linkage, "materialize", materialize_spy)
    titles, ratings = [], []
    for i in range(80):
        name, link = f"Saga {i:02}", f"tt{i}1"
        listing = {
            "id": f"tm{i}",
            "title": name,
            "type": "MOVIE",
            "release_year": "2001",
        }
        titles.append(listing | {"imdb_id": link if i else None})
        ratings.append(
            {"title": name, "year": "2001", "movie_link": link, "file_year": 2020}
        )
    catalog_df = silver.catalog_movies(create_input_df(spark, "catalog_titles", titles))
    ratings_df = silver.silver_ratings(
        create_input_df(spark, "ratings_merged", ratings)
    )
    [proposal] = linkage.propose_links(catalog_df, ratings_df).collect()
    assert proposal.matchedTitleNorm == "saga 00"
    assert max(df.count() for df in materialized_dfs) == 80


def test_linkage_model_beats_baseline_without_leakage(spark, sample, catalog):
    ratings = ratings_view(spark, sample)
    proposals = queries.learned_movie_links(spark, sample)
    catalog_ids = {
        (row.titleNorm, row.releaseYear): row.imdbId for row in catalog.collect()
    }
    ratings_ids = {
        (row.titleNorm, row.releaseYear): row.imdbId for row in ratings.collect()
    }
    proposed = {row[:2]: row[3:] for row in held_out(proposals)}
    matchable_keys = {
        key for key in proposed if catalog_ids[key] in ratings_ids.values()
    }

    model_misses = sum(
        ratings_ids.get(proposed[key]) != catalog_ids[key] for key in matchable_keys
    )
    exact_match_misses = sum(
        ratings_ids.get(key) != catalog_ids[key] for key in matchable_keys
    )
    assert model_misses <= exact_match_misses * 2 / 3
    assert (
        fmean(proposed[key] != (None, None) for key in proposed.keys() - matchable_keys)
        <= 0.5
    )

    corrupted_df = with_corrupted_labels(
        catalog, "imdbId", "imdbId IS NOT NULL", "'tt1'"
    )
    assert bag(linkage.propose_links(corrupted_df, ratings)) == bag(proposals)


@pytest.mark.parametrize(
    ("query", "movies", "labelled"),
    [
        (queries.predict_missing_scores, "true", "imdbScore BETWEEN 0 AND 10"),
        (
            queries.predict_certifications,
            "true",
            f"ageCertification NOT IN {labels.UNRATED}",
        ),
        (
            queries.predict_genres,
            "description IS NOT NULL",
            "regexp_matches(genres, '''\\w+''')",
        ),
        (queries.learned_movie_links, "true", "imdbId IS NOT NULL"),
    ],
)
def test_returns_one_row_per_non_training_movie_on_edge_cases(
    spark, awkward_dir, query, movies, labelled
):
    expected_sql = f"""
        SELECT titleNorm, releaseYear, if({labelled}, 'holdout', 'missing') AS split
        FROM ${{silver_catalog}} WHERE {movies} AND (split = 'missing' OR releaseYear % 5 = 0)
    """
    rows = collect_tuples(query(spark, awkward_dir))
    assert_same_rows(
        (row[:3] for row in rows), run_duckdb_sql(awkward_dir, expected_sql).fetchall()
    )
    assert query is queries.learned_movie_links or all(
        row[4] is not None for row in rows
    )


@pytest.mark.parametrize("examples", [0, 1])
def test_models_handle_empty_or_single_row_training_set(
    spark, sample, catalog, examples
):
    labelled_df = catalog.filter("ageCertification = 'R' AND imdbScore = 7")
    training_df = labelled_df.filter("releaseYear % 5 <> 0").limit(examples)
    movies = materialize(
        labelled_df.filter("releaseYear % 5 = 0").unionByName(training_df)
    )
    directors = silver.first_directors(raw_view(spark, sample).credits)

    certifications = labels.predict_certifications(movies).select(
        "predictedCertification"
    )
    assert set(bag(certifications)) == {("R" if examples else None,)}
    predicted_scores = scores.predict_scores(movies, directors).select("predictedScore")
    assert set(bag(predicted_scores)) == {(7.0 if examples else 5.0,)}
