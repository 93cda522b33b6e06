"""Synthetic collections with known patterns for the models to learn, plus some edge-case rows.

A title's genre drives its score, synopsis vocabulary and recommendations.
"""

import random
from decimal import Decimal

from reelshelf.schemas import COUNTERS, KINDS

TITLES, GENRES = 480, 12
AUDIENCE_PROFILES = [
    (5, 80, 5, 5, 5),
    (60, 10, 5, 5, 20),
    (5, 20, 10, 60, 5),
    (2, 3, 2, 3, 90),
]
EDGE_CASE_OVERRIDES = [
    {"genres": None, "studios": None, "recommendations": None},
    {"genres": [None, {"name": None}], "studios": [None, {"id": None}]},
    {"synopsis": "", "mean": None, "num_list_users": -5},
    {"statistics": {"status": dict.fromkeys(COUNTERS, "0")}},
    {"statistics": {"status": {"watching": "n/a"}}, "num_list_users": None},
    {"recommendations": [None, {"id": 10**12, "num_recommendations": 3}]},
]


def generate_synthetic_collections() -> dict[str, list[dict]]:
    rng = random.Random(0)

    def make_document(title_id: int) -> dict:
        genre = title_id % GENRES
        studio = rng.randrange(5)
        score = 5 + genre / 4 + studio / 5 + rng.gauss(0, 0.2)
        words = [f"Theme{genre}x{rng.randrange(4)}", *rng.sample("abcdefgh", 4), "語"]
        counts = [
            str(20 * share + rng.randrange(40))
            for share in rng.choice(AUDIENCE_PROFILES)
        ]
        recommended_ids = rng.sample(range(genre, 8 * GENRES, GENRES), 2)
        return {
            "seq": title_id,
            "id": title_id,
            "mean": Decimal(f"{score:.2f}"),
            "num_list_users": rng.randrange(5000),
            "synopsis": ", ".join(words),
            "genres": [{"name": f"Genre {genre}"}] * rng.randint(1, 2),
            "studios": [{"id": studio}],
            "statistics": {"status": dict(zip(COUNTERS, counts))},
            "recommendations": [
                {"id": rec_id, "num_recommendations": 2} for rec_id in recommended_ids
            ],
            **(rng.choice(EDGE_CASE_OVERRIDES) if title_id % 11 == 0 else {}),
        }

    def make_collection() -> list[dict]:
        conflicting_duplicates = [
            make_document(n + 1) | {"seq": TITLES + n, "id": 7} for n in range(200)
        ]
        return [*map(make_document, range(TITLES)), *conflicting_duplicates]

    return {f"{kind}_docs": make_collection() for kind in KINDS}
