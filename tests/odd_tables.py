"""Small edge-case input tables. All rows, including malformed bodies and misspelled titles, are synthetic test data."""

import json
import random
from datetime import datetime, timedelta
from itertools import product
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP_TYPE = pa.timestamp("us")
_FILM_FIELDS = {
    "title": pa.string(),
    "overview": pa.string(),
    "release_date": pa.string(),
    "vote_average": pa.float64(),
    "vote_count": pa.int64(),
    "popularity": pa.float64(),
}
SCHEMAS = {
    "films": {
        "film_id": pa.int64(),
        **_FILM_FIELDS,
        "genre_ids": pa.list_(pa.int32()),
        "original_language": pa.string(),
    },
    "feed_responses": {
        "response_id": pa.int64(),
        "crawl_id": pa.int64(),
        "market_id": pa.int64(),
        "feed": pa.string(),
        "page": pa.int32(),
        "pages_wanted": pa.int32(),
        "fetched_at": _TIMESTAMP_TYPE,
        "http_status": pa.int32(),
        "body": pa.string(),
    },
    "feed_records": {
        "record_id": pa.int64(),
        "film_id": pa.int64(),
        "feed": pa.string(),
        **_FILM_FIELDS,
        "fetched_at": _TIMESTAMP_TYPE,
        "landed_at": _TIMESTAMP_TYPE,
    },
    "title_lookups": {
        "lookup_id": pa.int64(),
        "title": pa.string(),
        "requested_at": _TIMESTAMP_TYPE,
        "landed_at": _TIMESTAMP_TYPE,
    },
    "description_searches": {"request_id": pa.int64(), "description": pa.string()},
    "map_points": {"film_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "map_centres": {"centre_id": pa.int64(), "x": pa.float64(), "y": pa.float64()},
    "stop_words": {"word": pa.string(), "lang": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

START_TIME = datetime(2025, 11, 1)
STOP_WORDS = [
    ("the", "en"),
    ("the", "en"),
    ("of", "en"),
    ("on", "en"),
    ("on", "fr"),
    ("la", "fr"),
    ("où", "fr"),
]

_TITLES = [
    None,
    "",
    " ",
    "Orbite",
    "orbite",
    " Orbite ",
    "Marée",
    "Marée",
    "L'île 100%s",
    "海",
    "海底",
    "🎬 Nuit",
]
_OVERVIEWS = [
    None,
    "",
    " ",
    "...",
    "the of ON",
    "a b c",
    "ÉTÉ L'été été",
    "<b>海底 мир</b>\n𝒜𝒜 ｚｚ x_1 ²³",
]
_VALID_DATES = [
    "2025-1-5",
    "2025-12-31",
    "2026-01-01",
    "0001-1-1",
    "1582-10-10",
    "9999-12-31",
    "2024-2-29",
]
_INVALID_DATES = [None, "", "2025", "2025-2-30", "0000-01-01", "05/11/2025"]
_NEAR_VALID_DATES = [
    "2025-12-31\n",
    " 2025-03-01",
    "2025-03-01T00:00:00",
    "２０２５-01-01",
]
_DATES = ["2025-01-05", *_VALID_DATES, *_INVALID_DATES, *_NEAR_VALID_DATES]
_RATINGS = [None, nan, inf, -inf, 0.0, -0.0, 7.0, 7.0, 7.5, 10.0]
_EMBEDDINGS = [
    None,
    [],
    [1.0],
    [None, 1.0],
    [nan, 0.0],
    [0.0, inf],
    [1.0, 2.0, nan],
    [-0.0, 0.0],
    [900.0, -4000.0],
]
_INVALID_JSON_BODIES = [
    None,
    "",
    " ",
    "<html>",
    '{"results":[{"id":1}',
    "{'results':[]}",
]
_TRAILING_TEXT_BODIES = [
    '{"results":[]}' + suffix for suffix in (" x", '{"results":[]}', "]", ',"1"')
]
_MISSING_RESULTS_BODIES = [
    "null",
    "7",
    "[]",
    '[{"results":[]}]',
    '{"Results":[]}',
    '{"success":false}',
    '{"inner":{"results":[]}}',
]
_NON_ARRAY_BODIES = ['{"results":null}', '{"results":{}}', '{"results":"[]"}']
_INVALID_BODIES = [
    *_INVALID_JSON_BODIES,
    *_TRAILING_TEXT_BODIES,
    *_MISSING_RESULTS_BODIES,
    *_NON_ARRAY_BODIES,
]


def write_table(path, name, rows):
    """Write rows, given as dicts or as tuples in column order, to one Parquet file."""
    records = [
        row if isinstance(row, dict) else dict(zip(SCHEMAS[name], row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])), path)


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        write_table(Path(data_dir) / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_response(response_id, feed, page, records, crawl_id=1, **overrides):
    """Build a valid ``feed_responses`` row, then apply any field ``overrides``."""
    body = json.dumps(
        {"page": page, "results": records, "total_pages": 5, "total_results": 100}
    )
    key_fields = {
        "response_id": response_id,
        "crawl_id": crawl_id,
        "market_id": 1,
        "feed": feed,
        "page": page,
    }
    return {
        **key_fields,
        "pages_wanted": 5,
        "fetched_at": START_TIME,
        "http_status": 200,
        "body": body,
        **overrides,
    }


def generate_edge_case_tables(seed=1, n_films=240):
    """Generate all input tables with edge cases and skewed keys.

    A single title, overview, map position, logged film and market each account for about a third of their table's rows.
    """
    rng = random.Random(seed)
    film_ids = [-(2**63), -5, 0, 2**63 - 1, *rng.sample(range(1, 10**12), n_films - 4)]
    films = [{"film_id": film_id, **_make_film(rng)} for film_id in film_ids]
    return {
        "films": films,
        "feed_responses": _make_responses(rng, film_ids),
        "feed_records": _simulate_redelivery(
            rng,
            [
                _make_feed_record(rng, record_id, films)
                for record_id in range(3 * n_films)
            ],
        ),
        "title_lookups": _simulate_redelivery(
            rng,
            [_make_lookup(rng, lookup_id, films) for lookup_id in range(2 * n_films)],
        ),
        "map_points": [
            (film_id, _make_embedding(rng)) for film_id in [*film_ids[:-12], 10**13]
        ],
        "map_centres": [
            (7, 0.0, 0.0),
            (-2, 2.0, 0.0),
            (2**40, 0.0, 2.0),
            (3, 2.0, 0.0),
            (5, -1e6, 1e6),
        ],
        "stop_words": STOP_WORDS,
        "embeddings": [(vec_id, _make_dense_vector(rng)) for vec_id in range(90)],
        "description_searches": _simulate_redelivery(
            rng, [(film_id, _make_film(rng)["overview"]) for film_id in film_ids[:80]]
        ),
    }


def _sample_skewed(rng, hot_value, edge_cases, typical_value):
    return rng.choices([hot_value, rng.choice(edge_cases), typical_value], [2, 1, 3])[0]


def _make_film(rng):
    topic = rng.randrange(12)
    words = [
        f"mot{topic}x{int(rng.expovariate(0.02))}"
        for _ in range(rng.choice([1, 3, 25, 40]))
    ]
    words += rng.choices(["la", "ou", "où", "the"])
    return {
        "title": _sample_skewed(
            rng, "Sans titre", _TITLES, f"Le film {rng.randrange(400)}"
        ),
        "overview": _sample_skewed(rng, "Résumé à venir.", _OVERVIEWS, " ".join(words)),
        "release_date": _sample_skewed(
            rng, "2025-06-01", _DATES, f"2025-{rng.randint(1, 12)}-{rng.randint(1, 28)}"
        ),
        "vote_average": rng.choice(_RATINGS),
        "vote_count": rng.choice([None, 0, 999, 1000, 2**40]),
        "popularity": rng.choice(_RATINGS),
        "genre_ids": rng.choice([None, [], [None, 1], [1], [2, 1], [3]]),
        "original_language": "fr",
    }


def _make_embedding(rng):
    grid_point = [rng.randint(-4, 8) / 4, rng.randint(-4, 8) / 4]
    return _sample_skewed(
        rng,
        [1.0, 1.0],
        _EMBEDDINGS,
        rng.choice([grid_point, [rng.gauss(1, 2), rng.gauss(1, 2)]]),
    )


def _make_dense_vector(rng):
    edge_cases = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        [None] + [1.0] * 63,
        [nan] * 64,
        [0.0] * 64,
        [1e6] * 64,
    ]
    return _sample_skewed(
        rng, [0.5] * 64, edge_cases, [rng.gauss(0, 1) for _ in range(64)]
    )


def _make_responses(rng, film_ids):
    pages = list(product(range(9), ("popular", "recent", "other"), range(1, 7)))
    rows = []
    for crawl_id, feed, page in pages + rng.sample(pages, 60):
        records = [
            _make_page_record(rng, film_ids) for _ in range(rng.choice([0, 3, 6]))
        ]
        row = make_response(len(rows) * 37 % 1009, feed, page, records, crawl_id)
        row.update(
            market_id=min(crawl_id % 4, 2),
            pages_wanted=rng.choice([1, 5, 7]),
            fetched_at=_random_timestamp(rng),
        )
        if crawl_id > 4 and rng.random() < 0.6:
            faults = [{"body": rng.choice(_INVALID_BODIES)}] * 5 + [
                {"http_status": rng.choice([None, 399, 400])}
            ]
            row.update(rng.choice(faults))
        if (crawl_id, feed) != (8, "recent"):
            rows.append(row)
    return rows + [
        make_response(2000 + index, "popular", 1, [], 9, body=body)
        for index, body in enumerate(_INVALID_BODIES)
    ]


def _make_page_record(rng, film_ids):
    unknown_fields = {"Title": None, "saga": {"id": 1, "name": "x"}, "a.b": 1}
    record = {
        "id": rng.choice([None, *film_ids[:90]]),
        **_make_film(rng),
        **unknown_fields,
    }
    record.update(vote_average=rng.choice([None, 7, 6.125, 1e-3]), popularity=1.5)
    return (
        {}
        if rng.random() < 0.03
        else {name: value for name, value in record.items() if rng.random() < 0.93}
    )


def _make_feed_record(rng, record_id, films):
    unknown_film = {
        **_make_film(rng),
        "film_id": rng.choice([None, 10**14 + record_id]),
    }
    film = _sample_skewed(rng, films[7], [unknown_film], rng.choice(films))
    updates = {
        name: value for name, value in _make_film(rng).items() if rng.random() < 0.12
    }
    fetched_at = _random_timestamp(rng)
    timestamps = {
        "fetched_at": fetched_at,
        "landed_at": fetched_at + _random_delay(rng),
    }
    feed = rng.choice(["popular", "recent", "recent", "other"])
    return {**film, **updates, **timestamps, "record_id": record_id, "feed": feed}


def _make_lookup(rng, lookup_id, films):
    title = _sample_skewed(
        rng, "Sans titre", [*_TITLES, "x", "inconnu " * 500], rng.choice(films)["title"]
    )
    for _ in range(rng.choice([0, 0, 0, 1, 2, 3]) if title else 0):
        pos = rng.randint(0, len(title))
        title = (
            title[:pos]
            + rng.choice(["", "É", " ", "😀"])
            + title[pos + rng.randint(0, 1) :]
        )
    requested_at = _random_timestamp(rng)
    return {
        "lookup_id": lookup_id,
        "title": title,
        "requested_at": requested_at,
        "landed_at": requested_at + _random_delay(rng),
    }


def _random_timestamp(rng):
    return START_TIME + timedelta(hours=rng.randrange(0, 240, 3))


def _random_delay(rng):
    return rng.choice(
        [
            timedelta(0),
            timedelta(hours=1),
            timedelta(hours=1, microseconds=1),
            timedelta(days=40),
        ]
    )


def _simulate_redelivery(rng, rows):
    delivered = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(delivered, len(delivered))
