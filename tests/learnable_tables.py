"""Generate synthetic catalog and ratings data with patterns the models should learn."""

import random
from string import ascii_lowercase

# Maps each genre to its predictive keywords and typical age certification.
GENRE_PROFILES = {
    "war": (["battle", "trench", "siege", "soldier"], "R"),
    "family": (["puppy", "bedtime", "picnic", "grandma"], "G"),
    "crime": (["heist", "alibi", "verdict", "gang"], "PG-13"),
    "music": (["choir", "tour", "ballad", "encore"], "PG"),
}
FILLER_WORDS = [f"word{index}" for index in range(60)]


def generate_training_tables(num_movies: int = 1800) -> dict[str, list[dict]]:
    """Generate rows for the titles, credits and merged ratings tables."""
    rng = random.Random(3)
    titles = [_random_title(rng, index) for index in range(num_movies)]
    credits = [
        {"id": title["id"], "person_id": str(rng.randrange(100, 1500)), "role": role}
        for title in titles
        for role in ("DIRECTOR", "ACTOR", "ACTOR")
    ]
    ratings = [_random_rating(rng, title) for title in titles if rng.random() < 0.85]
    return {
        "catalog_titles": titles,
        "catalog_credits": credits,
        "ratings_merged": ratings,
    }


def _random_title(rng: random.Random, index: int) -> dict:
    genre = rng.choice(list(GENRE_PROFILES))
    keywords, certification = GENRE_PROFILES[genre]
    score = rng.uniform(2, 9)
    row = {
        "id": f"tm{50_000 + index}",
        "title": "The Tale of " + "".join(rng.choices(ascii_lowercase, k=8)),
        "type": "MOVIE",
        "description": " ".join(
            rng.choices(keywords, k=2) + rng.choices(FILLER_WORDS, k=6)
        ),
        "release_year": str(rng.randrange(2000, 2020)),
        "age_certification": certification,
        "runtime": str(rng.randrange(70, 160)),
        "genres": f"['{genre}']",
        "imdb_id": f"tt{50_000 + index}",
        "imdb_score": f"{score:.1f}",
        "tmdb_score": f"{score + rng.uniform(-1, 1):.1f}",
    }
    missing_column = rng.choice(
        ["age_certification", "genres", "imdb_id", "imdb_score", *[None] * 12]
    )
    return {column: value for column, value in row.items() if column != missing_column}


def _random_rating(rng: random.Random, title: dict) -> dict:
    name = title["title"]
    return {
        "title": rng.choice([name, name, name[:-1], f"{name} (anniversary edition)"]),
        "year": str(int(title["release_year"]) + rng.choice([0, 0, 1])),
        "duration": title["runtime"],
        "rating": title.get("imdb_score"),
        "movie_link": f"https://example.org/{title['id'].replace('tm', 'tt')}/",
        "file_year": 2020,
    }
