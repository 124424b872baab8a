"""Generate small input tables with many malformed values, duplicates and skewed keys.

All data is synthetic, including the corrupt text files and archives.
"""

import random
from datetime import UTC, datetime, timedelta

from filmstrata.plans.layout import LAYOUT
from filmstrata.sources.tables import CREDIT_COLUMNS, TITLE_COLUMNS
from tests.support import to_csv_text, to_zip_bytes

BLANKS = [None, "", "  "]
TITLES = [
    *BLANKS,
    *[
        "[]",
        "12.",
        "3. []",
        "2.0",
        "5. 2.0",
        "1984",
        "\t7.\nFerry",
        " FERRY ",
        "ferry\t",
        "Fery",
    ],
    *[
        "\xa0",
        "Éclair",
        "Éclair",
        "ЛОДКА",
        "лодка",
        "ア",
        "🎬",
        "～",
        'O\'Hare, "Jr."',
        "a\\b",
    ],
    *["Untitled Project"] * 8,
    *(
        f"{index}. The Harbor of {name}"
        for index, name in enumerate(["Ab", "Abc", "Xyz", "Q"])
    ),
    "long " * 120,
]
YEARS = [
    *BLANKS,
    *[
        "2019.0",
        "TBA",
        "20190101000",
        "-15",
        "0",
        "2147483647",
        "-2147483648",
        "+2020",
        "\t2019\n",
    ],
    *["2019", " 2020", "2021", "1999", "2015", "02010"] * 3,
]
SCORES = [
    *BLANKS,
    *[
        "N/A",
        "NaN",
        "Infinity",
        "7,1",
        "7.5d",
        "1e999",
        ".6",
        "6e-01",
        "7.",
        "-3.5",
        "11",
        "0x10",
    ],
    *["7.0", "7", " 8.25 ", "5.5", "1.005"] * 3,
]
VOTES = [
    *BLANKS,
    *[
        "4.1M",
        "32.3K",
        "1.5k",
        "1,2",
        "12.9",
        "1B",
        ".5K",
        "1 K",
        "-3",
        "5\n",
        "9" * 20,
        "1200.0",
    ],
    *["123,456", "926K", "9223372036854775807", "9000000000000000000"],
]
DURATIONS = [
    *BLANKS,
    *[
        "95",
        " 95m",
        "1h 40m",
        "1h40m",
        "1h\t75m",
        "2h",
        "1H",
        "1.5h",
        "1h 40",
        "-5",
        "59",
        "60",
    ],
    *["0", "120", "89\n", "40000000h", "35791394h 8m", "2147483647", "99999999999"],
]
DATES = [
    *BLANKS,
    *[
        "July 16, 2019",
        " july 6, 2020 ",
        "MAY 05, 2021",
        "February 29, 2020",
        "February 29, 2019",
    ],
    *[
        "Jul 16, 2010",
        "July 2010",
        "2010",
        "2010-07-16",
        "July 16, 2010 (festival)",
        "May 0, 2010",
    ],
]
CERTIFICATIONS = [
    *BLANKS,
    *["PG13", "pg_13", "tv ma", "nc\t17", "TVPG", "Not Rated", "R", "\t", "16+"],
]
LISTS = [
    *BLANKS,
    *[
        "[]",
        "['']",
        "drama",
        "['drama']",
        "['war', 'drama', 'war']",
        "['US','us', 'É']",
    ],
    *["['war', 'dra", "['', 'US', 'war']"],
]
RATING_IMDB_IDS = [*(f"tt{index}" for index in range(60)), *["tt7"] * 8]
TITLE_IDS = [
    *(f"tm{index}" for index in range(25)),
    *["tm3", " tm3 "] * 6,
    "TM3",
    *BLANKS,
]
PERSON_IDS = [
    *BLANKS,
    *["007", "17.0", "unknown", "9" * 20, "5000000000", "65536", "-4", *["9"] * 8],
    *map(str, range(1, 14)),
]
NAMES = [*BLANKS, "Ada", " Ada ", "ada", "Bo", "Émile", "Zed; Jr", "🎬", "～"]
ROLES = [
    *BLANKS,
    *[
        "DIRECTOR",
        " director ",
        "Director",
        *["ACTOR", "actor"] * 3,
        "WRITER",
        "ACTOR\t",
    ],
]

BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=UTC)


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate rows for all eight input tables, keyed by table name."""
    rng = random.Random(seed)
    deliveries = {f"d{index}": _random_delivery(rng, index) for index in range(6)}
    files = {
        f"{name}/{path}": text
        for name in deliveries
        for path, text in deliveries[name].items()
    }
    files |= {
        "loose.csv": "a,A,a\n1",
        "notes": "",
        "deep/er/catalog/titles.csv": "id\ntm1\n",
    }
    titles = [_random_title(rng, index) for index in range(500)]
    near_duplicates = [
        row | {rng.choice(TITLE_COLUMNS): rng.choice([None, "1"])} for row in titles
    ]
    return {
        "catalog_titles": _add_duplicates(rng, titles + near_duplicates),
        "catalog_credits": _add_duplicates(
            rng, [_random_credit(rng) for _ in range(900)]
        ),
        "ratings_merged": _add_duplicates(
            rng, [_random_rating(rng) for _ in range(400)]
        ),
        "ratings_listing": [_random_rating(rng) for _ in range(80)],
        "ratings_details": [_random_rating(rng) for _ in range(80)],
        "landing_files": [
            {"path": path, "modified_at": _random_timestamp(rng), "content": text}
            for path, text in files.items()
        ],
        "landing_archives": _random_archives(rng, list(deliveries.values())),
        "load_log": _add_duplicates(
            rng, [_random_log_entry(rng, index) for index in range(30)]
        ),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random) -> datetime:
    return BASE_TIMESTAMP + timedelta(
        days=rng.randrange(4), microseconds=rng.choice([-1, 0, 10**10])
    )


def _random_title(rng: random.Random, index: int) -> dict:
    use_shared_id = index % 2 == 0
    return {
        "id": rng.choice(TITLE_IDS) if use_shared_id else f"tm{1000 + index}",
        "title": rng.choice(TITLES),
        "type": rng.choice([*["MOVIE", " movie"] * 5, "SHOW", "MOVIE\t", None]),
        "description": rng.choice(
            [*BLANKS, 'A "war", at\nsea', "love and loss", "!!!"]
        ),
        "release_year": rng.choice(YEARS),
        "age_certification": rng.choice(CERTIFICATIONS),
        "runtime": rng.choice(DURATIONS),
        "genres": rng.choice(LISTS),
        "production_countries": rng.choice(LISTS),
        "imdb_id": rng.choice([*BLANKS * 12, *RATING_IMDB_IDS, " tt7", "tt999", "TT7"]),
        "imdb_score": rng.choice(SCORES),
        "imdb_votes": f"{2001 + index}.0" if use_shared_id else rng.choice(VOTES),
        "tmdb_popularity": rng.choice([*SCORES, "1e300"]),
        "tmdb_score": rng.choice(SCORES),
    }


def _random_credit(rng: random.Random) -> dict:
    choices = (PERSON_IDS, TITLE_IDS, NAMES, ROLES)
    return dict(zip(CREDIT_COLUMNS, map(rng.choice, choices), strict=True))


def _random_rating(rng: random.Random) -> dict:
    link = f"https://example.org/title/{rng.choice(RATING_IMDB_IDS)}/?from=tt1"
    return {
        "title": rng.choice(TITLES),
        "year": rng.choice(YEARS),
        "release_date": rng.choice(DATES),
        "duration": rng.choice(DURATIONS),
        "rating": rng.choice(SCORES),
        "votes": rng.choice(VOTES),
        "movie_link": rng.choice([*BLANKS, "https://example.org/TT1", *[link] * 8]),
        "file_year": rng.choice([2010, 2011, 2015, 2020, 2020, 2025]),
    }


def _random_log_entry(rng: random.Random, entry_id: int) -> dict:
    return {
        "entry_id": entry_id,
        "archive_id": rng.randrange(12),
        "status": rng.choice(["started"] * 4 + ["loaded", "failed", "LOADED", ""]),
        "logged_at": _random_timestamp(rng),
    }


def _random_csv(rng: random.Random, columns: tuple[str, ...], rows: list[dict]) -> str:
    """Build CSV text with reordered and extra columns, inconsistent headers and ragged rows."""
    csv_columns = rng.sample(columns, len(columns)) + rng.sample(
        ["", "2nd, unit", "source", " "], 2
    )
    header = [
        rng.choice([name, name.upper(), name.replace("_", " - ")])
        for name in csv_columns
    ]
    records = [
        [row.get(name.lower()) for name in csv_columns] + ["surplus"] for row in rows
    ]
    lengths = [len(csv_columns) + rng.choice([0, 0, 0, 1, -1]) for _ in rows]
    records = [record[:length] for record, length in zip(records, lengths, strict=True)]
    text = to_csv_text(header, [], *records, ending=rng.choice(["\n", "\r\n"]))
    return rng.choice(["", "\ufeff", "\n"]) + rng.choice([text, text.rstrip("\r\n")])


def _random_delivery(rng: random.Random, index: int) -> dict[str, str]:
    titles = [_random_title(rng, 40 * index + offset) for offset in range(40)]
    files = {
        "catalog/titles.csv": _random_csv(rng, TITLE_COLUMNS, titles),
        "catalog/credits.csv": _random_csv(
            rng, CREDIT_COLUMNS, [_random_credit(rng) for _ in range(60)]
        ),
    }
    for family in LAYOUT.ratings if index < 2 else ():
        for path in family.files:
            files[path] = _random_csv(
                rng, family.columns, [_random_rating(rng) for _ in range(4)]
            )
    overrides = [
        {
            "ratings/2009/movies_2009.csv": "Title\nOld",
            "ratings/2012/merged_movies_data_2012.csv": "",
        },
        {
            "ratings/2015/movies_2015.csv": None,
            "ratings/2011/merged_movies_data_2011.csv": "a b,a-b",
        },
        {"catalog/titles.csv": "id,title,ID\ntm1,Lost,tm1\n"},
        {"catalog/credits.csv": None, "ratings/notes.txt": "later"},
        {"catalog/credits.csv": "", "catalog/Titles.csv": "id\n"},
        {"catalog/credits.csv": 'person_id\n""\n  \n'},
    ]
    return {
        path: text
        for path, text in (files | overrides[index]).items()
        if text is not None
    }


def _random_archives(
    rng: random.Random, deliveries: list[dict[str, str]]
) -> list[dict]:
    root_dirs = ["drop 1+%/", "", "export/"]
    contents = [
        to_zip_bytes(
            (root_dirs[index % 3] + path, text) for path, text in delivery.items()
        )
        for index, delivery in enumerate(deliveries)
    ]
    contents += [
        contents[3],
        contents[4][:50],
        to_zip_bytes([]),
        to_zip_bytes([("../up.csv", "id")]),
    ]
    return [
        {
            "archive_id": archive_id,
            "received_at": _random_timestamp(rng),
            "content": content,
        }
        for archive_id, content in enumerate(contents)
    ]
