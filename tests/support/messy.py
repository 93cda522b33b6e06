"""Generate a small crawl dataset with a high rate of edge cases and data quality issues.

All data is synthetic, including the deliberately corrupted text.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

from reelshelf.schemas import COUNTERS, KINDS
from tests.support.tables import START_TIME

EXTREME_IDS = [-3, 0, 2**31, 2**40 + 7, 2**63 - 1]
TEXTS = [
    "",
    " pad ",
    "None",
    'q"uo\\te',
    "two\nlines\r",
    "e\u0301",
    "é",
    "😀😀",
    "日本語",
    "\u2028x",
    "7",
]
GENRES = [
    "Action",
    "action",
    "Action ",
    "",
    "Ecchi",
    "Harem",
    "Drama",
    "怪談",
    "😀",
    "\uffee",
    "a,b",
]
DATES = [
    *(
        "1999-04-03",
        "2004-1-9",
        "1999-04",
        "2010",
        "03/04/1999",
        "3.4.1999",
        "03-04-2001",
    ),
    *(
        "1999-02-30",
        "0000-00-00",
        "0000",
        "1999-13",
        "soon",
        "",
        " 1999",
        "1999\n",
        "3/4-1999",
    ),
    *(
        "1999-04-03 junk",
        "99-04-03",
        "١٩٩٩",
        "19999",
        "2000-02-29",
        "1900-02-29",
        "1200-01-01",
    ),
]
TIMESTAMPS = [
    *("2020-01-02T03:04:05+09:00", "2020-01-01T19:00:00Z", "2021-06-30T23:59:59-03:30"),
    *(
        "2020-02-30T00:00:00Z",
        "2020-01-01T24:00:00Z",
        "2020-01-01T00:00:60Z",
        "2020-01-01",
        "",
    ),
    *(
        "2020-01-01 00:00:00Z",
        "2020-01-01T00:00:00",
        "2020-01-01T00:00:00Z\n",
        "unknown",
    ),
    *("2020-01-01T00:00:00.5Z", "2020-01-01T00:00:00+0900", "1850-01-01T00:00:00Z"),
]
COUNT_STRINGS = [
    "0",
    "7",
    "007",
    "120",
    "999999999",
    "1000000000",
    "-1",
    "+1",
    " 1",
    "1\n",
    "1,204",
    "",
    "٣",
]
SEASONS = ["winter", "spring", "summer", "fall", "Fall", "autumn", ""]
RELATIONS = ["sequel", "prequel", "adaptation", "Sequel", "other"]
INVALID_VALUES = [
    None,
    "N/A",
    "12",
    12,
    -4,
    7.125,
    99.995,
    2**31,
    10**25,
    True,
    [],
    [1, None],
    {"a": 1},
]
MALFORMED_BODIES = [
    None,
    "",
    "{}",
    " { } ",
    "[]",
    "null",
    "7",
    "<html>",
    '[{"id": 1}]',
    "{'id': 1}",
]
TRAILING_GARBAGE = [" x", "}", ",", '{"id": 2}', "]"]


class MessyCrawlGenerator:
    """Generate tables deterministically from a seed, with about a third of each on one hot key."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        tables = {
            "dead_ids": [
                {"kind": self._any_kind(), "id": self._id(220)} for _ in range(90)
            ],
            "fetch_log": self._redelivered(
                [self._response(seq * 3) for seq in range(900)]
            ),
            "season_pages": self._redelivered(
                [self._page(seq * 2) for seq in range(260)]
            ),
        }
        for kind in KINDS:
            # Only manga reach the maximum id, so the anime crawl still has ids left to resume with.
            stored_ids = [self._id(150, extremes=kind == "manga") for _ in range(220)]
            tables[f"{kind}_docs"] = self._collection(kind, stored_ids)
            tables[f"{kind}_staged"] = self._collection(
                kind, [self._id(190) for _ in range(70)]
            )
            for document in tables[f"{kind}_staged"][::4]:
                document |= {
                    "genres": [{"name": f"New {document['seq'] % 3}"}],
                    "media_type": "new",
                }
        return tables

    def _pick(self, values, null_share: float = 0.15):
        return None if self.random.random() < null_share else self.random.choice(values)

    def _maybe(self, value):
        return self._pick([value])

    def _list(self, make_entry, longest: int = 4):
        return self._maybe(
            [self._maybe(make_entry()) for _ in range(self.random.randint(0, longest))]
        )

    def _id(self, max_id: int, extremes: bool = True) -> int:
        draw = self.random.random()
        if extremes and draw < 0.05:
            return self.random.choice(EXTREME_IDS)
        return 5 if draw > 0.7 else self.random.randint(1, max_id)

    def _any_kind(self) -> str:
        return self.random.choice([*KINDS * 8, "Anime", "", "007", "a/b=c"])

    def _collection(self, kind: str, ids: list[int]) -> list[dict]:
        seq_numbers = self.random.sample(range(-20, 2000), len(ids))
        return [
            {"seq": seq, **self._document(kind, n)} for seq, n in zip(seq_numbers, ids)
        ]

    def _document(self, kind: str, title_id: int) -> dict:
        pick = self._pick

        def make_relation():
            return {"id": pick(range(160)), "relation_type": pick(RELATIONS)}

        document = {
            "id": title_id,
            "title": pick(TEXTS),
            "main_picture": self._maybe({"large": pick(TEXTS)}),
            "alternative_titles": self._maybe(
                {
                    "synonyms": self._list(lambda: pick(TEXTS)),
                    "en": pick(TEXTS),
                    "ja": pick(TEXTS),
                }
            ),
            "start_date": pick(DATES),
            "end_date": pick(DATES),
            "start_season": self._maybe(
                {"year": pick([1999, 2000, 2002, -(2**31)]), "season": pick(SEASONS)}
            ),
            "synopsis": pick([*TEXTS * 9, "long 語 " * 9000]),
            "mean": pick(
                [Decimal(text) for text in ("1.00", "7.01", "7.02", "8.55", "10.00")]
            ),
            **{
                name: pick([0, 1, 5, 5, 900, 2**31 - 1, -(2**31)])
                for name in ("rank", "popularity", "num_scoring_users")
            },
            "num_list_users": pick(
                [0, 5, 5, 2**31 - 1, *range(100, 130)], null_share=0.05
            ),
            "nsfw": pick(["white", "gray", "grey", "Black", ""]),
            "created_at": pick(TIMESTAMPS),
            "updated_at": pick([*TIMESTAMPS[:3] * 4, *TIMESTAMPS]),
            "media_type": pick(["tv", "TV", "", " ", "(all)", "it's", kind]),
            "status": pick(["finished", "", "airing"]),
            "genres": self._list(lambda: {"name": pick(GENRES)}, longest=6),
            "related_anime": self._list(make_relation, longest=3),
            "related_manga": self._list(make_relation, longest=3),
            "recommendations": self._list(
                lambda: {
                    "id": self._maybe(self._id(170)),
                    "num_recommendations": pick([-1, 0, 1, 9]),
                }
            ),
        }
        if kind == "anime":
            counters = {
                name: pick([*COUNT_STRINGS[:5] * 6, *COUNT_STRINGS], null_share=0.05)
                for name in COUNTERS
            }
            return document | {
                "rating": pick(["g", "r", ""]),
                "source": pick(["manga", "", "(none)"]),
                "num_episodes": pick([0, 12]),
                "studios": self._list(
                    lambda: {"id": self._maybe(self._id(60)), "name": pick(TEXTS)}
                ),
                "statistics": self._maybe({"status": self._maybe(counters)}),
            }
        return document | {
            "num_volumes": pick([0, 3]),
            "num_chapters": pick([0, 30]),
            "authors": self._list(
                lambda: {"id": self._maybe(self._id(30)), "last_name": pick(TEXTS)}
            ),
        }

    def _mistyped(self, value):
        if self.random.random() < 0.08:
            return self.random.choice(INVALID_VALUES)
        if isinstance(value, dict):
            retained_keys = [name for name in value if self.random.random() < 0.93]
            return {name: self._mistyped(value[name]) for name in retained_keys}
        if isinstance(value, list):
            return [self._mistyped(entry) for entry in value]
        return float(value) if isinstance(value, Decimal) else value

    def _body(self, payload: dict) -> str | None:
        text = json.dumps(
            {name: self._mistyped(value) for name, value in payload.items()},
            indent=self._pick([1], null_share=0.7),
            ensure_ascii=self.random.random() < 0.5,
        )
        edge_case_bodies = [
            self.random.choice(MALFORMED_BODIES),
            text[: self.random.randrange(len(text))],
            text + self.random.choice(TRAILING_GARBAGE),
            f"\r\n {text}\t\n",
        ]
        return (
            self.random.choice(edge_case_bodies)
            if self.random.random() < 0.12
            else text
        )

    def _response(self, seq: int) -> dict:
        kind, title_id = self._any_kind(), self._id(220)
        extra_fields = {
            "": 1,
            "Title": "other case",
            "a.b": {"id": 9, "title": "nested"},
        }
        offset_seconds = self.random.randrange(0, 40_000, 100) + self.random.choice(
            [0, 0, 0, 80_000]
        )
        return {
            "seq": seq,
            "kind": kind,
            "id": title_id,
            "fetcher_id": self.random.choice([1, 1, 2, 3, 4]),
            "fetched_at": START_TIME
            + timedelta(seconds=offset_seconds, microseconds=self.random.randint(0, 1)),
            "status_code": self._pick(
                [200, 200, 200, 404, 429, 503, 201], null_share=0.05
            ),
            "body": self._body(
                self._document(kind, title_id) | self.random.choice([{}, extra_fields])
            ),
        }

    def _page(self, seq: int) -> dict:
        next_links = [
            "",
            "?offset=100",
            "?offset=&offset=5",
            "?Offset=3",
            "?offset=99999999999",
            "?offset=007",
        ]
        entries = [
            {"node": {"id": self._id(230), "title": self._pick(TEXTS)}}
            for _ in range(self.random.randint(0, 4))
        ]
        return {
            "seq": seq,
            "walk_id": self._id(35),
            "year": self.random.choice([1999, 2025, -1]),
            "season": self.random.choice(SEASONS),
            "page_no": self.random.choice(
                [0, 0, 0, 1, 1, 1, 2, 2, 3, 4, -1, 2**31 - 1]
            ),
            "status_code": self._pick([*[200] * 15, 503], null_share=0.02),
            "body": self._body(
                {"data": entries, "paging": {"next": self._pick(next_links, 0.05)}}
            ),
        }

    def _redelivered(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = [
            *rows,
            *self.random.sample(rows, 30),
            *[rows[7]] * (len(rows) // 2),
        ]
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))
