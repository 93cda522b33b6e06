"""Golden dataset of six synthetic documents, small enough to verify every report by hand."""

from decimal import Decimal


def _document(
    title_id, title, en, ja, dates=(None, None), genres=(), studios=None, **fields
):
    if "mean" in fields:
        fields["mean"] = Decimal(fields["mean"])
    return {
        "seq": title_id,
        "id": title_id,
        "title": title,
        "alternative_titles": {
            "synonyms": fields.pop("synonyms", []),
            "en": en,
            "ja": ja,
        },
        "start_date": dates[0],
        "end_date": dates[1],
        "start_season": {"season": fields.pop("season", None)},
        "genres": [{"name": name} for name in genres],
        "studios": [
            {"id": studio_id, "name": name}
            for studio_id, name in (studios or {}).items()
        ],
        "statistics": {"status": {"completed": fields.pop("completed", None)}},
        **fields,
    }


ANIME = [
    _document(
        1,
        "Alpha",
        "Alpha Story",
        "アルファ",
        ("2000-01-01", "2004-01-01"),
        ["Action", "Ecchi", "Harem"],
        {10: "North"},
        synonyms=["A", "A1"],
        season="winter",
        created_at="2020-01-02T03:04:05+09:00",
        nsfw="gray",
        media_type="tv",
        status="finished",
        rating="r",
        source="manga",
        mean="8.5",
        num_list_users=1000,
        completed="700",
    ),
    _document(
        2,
        "Beta",
        "Bees",
        "ベータ",
        ("1999", "1999-04"),
        ["Action"],
        {10: "North", 20: "South"},
        season="spring",
        media_type="movie",
        mean="7.0",
        num_list_users=500,
        completed="300",
    ),
    _document(
        5, "Go", None, "囲碁部", ("2010-07-01", "2010-06-01"), ["Drama"], {30: "East"}
    ),
    _document(
        7,
        "Delta",
        "",
        "",
        ("2020-01-05", None),
        studios={40: "West"},
        season="winter",
        mean="9.0",
        num_list_users=500,
        completed="100",
    ),
]

# Manga 1 shares its id with an anime on purpose.
MANGA = [
    _document(
        1,
        "Alpha Book",
        "Alpha",
        "本",
        ("1990-01-01", "1998-01-01"),
        ["Action", "Romance"],
        media_type="manga",
        status="finished",
        mean="9.1",
        num_list_users=800,
    ),
    _document(3, "Mu", "Mu Tales", "ムー", genres=["Romance"], num_list_users=20),
]
