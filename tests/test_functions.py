"""Test column expressions on fixed and generated text. All malformed input is synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from dateutil import parser
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelshelf.crawl.listings import parse_next_offset
from reelshelf.functions import titles
from reelshelf.functions.dates import detect_date_format, parse_date
from reelshelf.functions.documents import extract_document_columns
from reelshelf.functions.free_dates import with_free_text_date
from reelshelf.functions.json_values import to_single_line_json, with_json_object
from reelshelf.functions.numbers import percentage
from tests.support.comparison import collect_tuples

json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**30), 10**30) | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children),
    max_leaves=8,
)
json_objects = st.dictionaries(st.text(max_size=3), json_values, min_size=1, max_size=3)


def create_text_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


def evaluate(spark, texts, expression) -> dict:
    return dict(create_text_df(spark, texts).select("text", expression).collect())


def collect_parseable_texts(spark, texts) -> set[str]:
    parsed_df = with_json_object(
        create_text_df(spark, texts), "parsed", F.col("text"), ["a"]
    )
    return {
        row.text
        for row in parsed_df.filter("parsed IS NOT NULL").select("text").collect()
    }


def is_filled_object(text: str) -> bool:
    try:
        value = json.loads(text)
    except ValueError:
        return False
    return isinstance(value, dict) and bool(value)


def test_only_strict_json_objects_are_accepted(spark):
    valid = {
        '{"a":1}',
        ' \r\n{ "b" : null }\t',
        '{"a":1,"a":2}',
        '{"a":{"x":1,"x":2}}',
        '{"":0}',
    }
    malformed_values = [
        "NaN",
        "Infinity",
        "01",
        "+1",
        "1.",
        "'x'",
        '"x\ny"',
        '"\\q"',
        "[1,]",
        "/**/1",
        "True",
    ]
    invalid = {
        *[f'{{"{key}":{value}}}' for key in "ab" for value in malformed_values],
        *[
            f'{{"a":1}}{suffix}'
            for suffix in (" x", "}", ",", "]}", ',{"a":2}', '],"b":[1', "\0")
        ],
        *(
            '{"a":1,}',
            "{a:1}",
            "{}",
            '[{"a":1}]',
            '\ufeff{"a":1}',
            '{"a":{"b":1}',
            '{"a":[1',
            "",
        ),
    }
    # Inputs crafted to escape the parser's wrapper array or mimic its end-of-text sentinel.
    invalid |= {
        '{"a":1}],"values":[{"title":"x"}',
        '{"a":1},{"end":true}',
        '{"a":1},{}],"b":[1',
    }
    valid |= {'{"title":"t","_reelshelf_end_of_text":"x"}', '{"fault":1,"values":2}'}
    assert collect_parseable_texts(spark, valid | invalid | {None}) == valid


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(json_objects, min_size=5, max_size=10))
def test_corrupted_json_validation_matches_python_parser(spark, objects):
    valid_texts = [json.dumps(value) for value in objects]
    texts = {
        corrupted
        for text in valid_texts
        for pos in range(len(text) + 1)
        for corrupted in (text[:pos], text[:pos] + text[pos + 1 :], text + text[pos:])
    }
    assert collect_parseable_texts(spark, texts) == set(filter(is_filled_object, texts))


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(json_objects, min_size=5, max_size=10))
def test_single_line_json_preserves_value(spark, objects):
    texts = [
        json.dumps(v, indent=2, ensure_ascii=escape)
        for v in objects
        for escape in (True, False)
    ]
    for text, line in evaluate(
        spark, texts, to_single_line_json(F.col("text"))
    ).items():
        assert json.loads(line) == json.loads(text)
        assert "\n" not in line and "\r" not in line


def test_single_line_json_unescapes_only_complete_non_ascii_characters(spark):
    unchanged_fields = r'"z": 1.10, "a": 1e999, "b": "\\u00e9 \u0022 \ud800"'
    escaped, unescaped = (
        f'{{"c": "{text * 5000}", {unchanged_fields}}}'
        for text in (r"\u00E9\ud83d\ude00", "é😀")
    )
    assert evaluate(spark, [escaped], to_single_line_json(F.col("text"))) == {
        escaped: unescaped
    }


def test_type_mismatch_nulls_only_affected_field(spark):
    body = """{"title": 7, "title": "last", "synopsis": 7, "mean": 7.125, "rank": "7",
               "popularity": 7.5, "num_episodes": 2147483648, "start_season": [1],
               "genres": [{"name": "A"}, 5, {"name": 5}, null, {"name": "B"}],
               "statistics": {"status": {"watching": 12, "completed": "34", "dropped": true}}}"""
    fields = list(json.loads(body))
    parsed_df = with_json_object(
        create_text_df(spark, [body]), "parsed", F.col("text"), fields
    )
    assert collect_tuples(
        parsed_df.select(*extract_document_columns("parsed", fields))
    ) == [
        (
            "last",
            None,
            Decimal("7.13"),
            *[None] * 4,
            [("A",), None, (None,), None, ("B",)],
            (("12", "34", None, None, None),),
        )
    ]


def test_date_parsing_and_format_detection(spark):
    expected = {
        "1999-04-03": (date(1999, 4, 3), "full"),
        "1999-4": (date(1999, 4, 1), "year_month"),
        "1999": (date(1999, 1, 1), "year"),
        "03/04/1999": (date(1999, 4, 3), "day_first"),
        "3 Apr 1999": (date(1999, 4, 3), "custom"),
        **dict.fromkeys(
            ["1999-02-30", "soon", "", "1999 ", "0000", "3/4.1999"], (None, "invalid")
        ),
        None: (None, None),
    }
    formats = ["d MMM yyyy"]
    date_and_format = F.struct(
        parse_date(F.col("text"), formats), detect_date_format(F.col("text"), formats)
    )
    assert evaluate(spark, expected, date_and_format) == expected


def free_dates(spark, texts, **options) -> dict:
    df = create_text_df(spark, texts)
    return dict(with_free_text_date(df, "free", F.col("text"), **options).collect())


def test_free_text_date_parsing(spark):
    third_of_april = [
        *(
            "3rd of April, 1999",
            "Sat, Apr 3 1999 10:20:30 +0900",
            "3/4/99",
            "030499",
            "3 - 4 - 99",
        ),
        *(
            "1999-04-03T23:59:59Z",
            "1999-04-03 (planned)",
            "1999 Apr. 3",
            "Saturday, 1999-4-3",
        ),
        *(
            "Sat Apr  3 10:20:30 UTC 1999",
            "10:20 pm, 3 April 1999",
            "\t03-APR-99 (a (b) 7)\n",
        ),
        *(
            "3 April 1999 10.30",
            "3.4.1999 10.30",
            "1999 3 April",
            "3. 4.99",
            "Apr. 3.99",
        ),
        *(
            "Sat Apr 3 10:00:00 JST 1999",
            "(tv) 3.4.99 (rerun 3 May 2024)",
            "Apr 3rd '99",
        ),
    ]
    expected = {
        **dict.fromkeys(third_of_april, (date(1999, 4, 3), "day")),
        "July 32nd": (date(2032, 7, 1), "month"),
        "10:30 Oct 3 1999": (date(1999, 10, 3), "day"),
        **dict.fromkeys(
            ["Sept '07", "September 2007", "9/2007"], (date(2007, 9, 1), "month")
        ),
        **dict.fromkeys(
            ["Apr-99", "4.99", "99/4", "1999 Apr"], (date(1999, 4, 1), "month")
        ),
        **dict.fromkeys(
            ["Autumn 2010", "Fall of '10", "2010 fall"], (date(2010, 10, 1), "season")
        ),
        **dict.fromkeys(["1987", "'87", "87"], (date(1987, 1, 1), "year")),
    }
    assert free_dates(spark, expected) == expected


def test_dates_parse_day_first_unless_invalid_or_iso_format(spark):
    expected = {
        **dict.fromkeys(
            ["17-02-24", "170224", "02/17/24", "20240217"], date(2024, 2, 17)
        ),
        **dict.fromkeys(
            ["1999/04/03", "19990403", "99-04-03", "990403"], date(1999, 3, 4)
        ),
        "1999-04-03": date(1999, 4, 3),
        "1999-13-04": date(1999, 4, 13),
        "04/25/03": date(2003, 4, 25),
        "'05 4 3": date(2005, 3, 4),
    }
    assert {
        text: parsed.date for text, parsed in free_dates(spark, expected).items()
    } == expected


def test_date_range_parses_to_start_date_regardless_of_end(spark):
    expected = {
        **dict.fromkeys(
            ["Apr 3, 1999 - Jun 5, 2000", "1999-04-03 - ?"], date(1999, 4, 3)
        ),
        **dict.fromkeys(["April 3-5, 1999", "April 3rd-33rd,1999"], date(1999, 4, 3)),
        "April 10-12, 1999": date(1999, 4, 10),
        "Sep-Dec 2007": date(2007, 9, 1),
        "Nov-Feb 1980": date(1980, 11, 1),
        **dict.fromkeys(["1987-1991", "1987 - 1950"], date(1987, 1, 1)),
        **dict.fromkeys(["Feb 30, 1999 - Dec 31, 1999", "April 31-33, 1999"]),
        # The third token is parsed as the year when no other year is present.
        "April 10-12": date(2012, 4, 10),
    }
    assert {
        text: parsed.date for text, parsed in free_dates(spark, expected).items()
    } == expected


def test_yearless_invalid_and_unrecognized_dates_parse_to_null(spark):
    texts = [
        *("6/2", "7/24", "Apr 24", "August 1st", "Spring", "31", "10.30"),
        *(
            "31 Feb 1999",
            "29.2.1900",
            "1999-13",
            "0000-00-00",
            "0000",
            "21 Summer 2021",
        ),
        *(
            "soon",
            "",
            None,
            "1 2 3 1999",
            "(rerun 3 May 2024)",
            "(1987)",
            "maybe around 1987?",
        ),
        *(
            "vol. 8, Apr 3rd '99",
            "Sep ??, 2007",
            "Apr 3 to May 1, 1999",
            "3APR99",
            "03041999",
        ),
        *(
            "1999年4月3日",
            "１９９９/４/３",
            "3.4.199",
            "9" * 30,
            "(" * 50_000,
            ", " * 50_000 + "x",
        ),
    ]
    assert free_dates(spark, texts) == dict.fromkeys(texts, (None, None))


def test_two_digit_year_window_is_configurable(spark):
    def parse_years(**options) -> list[int]:
        parsed = free_dates(spark, ["'29", "'30", "'74", "'75", "1850"], **options)
        return [parsed[text].date.year for text in sorted(parsed)]

    assert parse_years() == [2029, 2030, 2074, 1975, 1850]
    assert parse_years(first_year=1930) == [2029, 1930, 1974, 1975, 1850]


def test_free_text_dates_match_dateutil(spark):
    formats = [
        "%d %B %Y",
        "%b %d, %Y",
        "%d/%m/%y",
        "%d.%m.%Y",
        "%A %d %b %Y",
        "%m/%d/%Y",
        "%B %Y",
    ]
    days = [
        date(1985, 1, 1) + timedelta(days=offset) for offset in range(0, 14_000, 197)
    ]
    texts = {day.strftime(fmt) for day in days for fmt in formats}
    default_date = datetime(2000, 1, 1)
    expected = {
        text: parser.parse(text, dayfirst=True, default=default_date).date()
        for text in texts
    }
    assert {
        text: parsed.date for text, parsed in free_dates(spark, texts).items()
    } == expected


def test_percentage_is_exact(spark):
    pairs = [
        (1, 32),
        (0, 5),
        (5, 5),
        (2, 3),
        (10**18 - 1, 32 * 10**17),
        (10**17 - 1, 32 * 10**17),
    ]
    df = spark.createDataFrame([*pairs, (0, 0)], "part long, total long")
    expected = [
        (Decimal(100 * p) / t).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for p, t in pairs
    ]
    actual = collect_tuples(df.select(percentage(F.col("part"), F.col("total"))))
    assert [value for (value,) in actual] == [*expected, None]


def test_legacy_title_format(spark):
    variants = {"original": 'a "b"\n\\語', "en": "", "jp": None}
    title = F.struct(
        *[F.lit(text).cast("string").alias(name) for name, text in variants.items()]
    )
    round_trip = titles.title_from_json(titles.title_to_json(title, missing=None))
    legacy, restored = (
        spark.range(1).select(titles.title_to_json(title), round_trip).first()
    )
    assert json.loads(legacy) == [
        {"original": variants["original"]},
        {"en": ""},
        {"jp": "None"},
    ]
    assert restored.asDict() == variants


def test_parse_next_offset(spark):
    expected = {
        "s?offset=100&limit=5": 100,
        "s?limit=5": None,
        "s?offset=&offset=2": None,
    }
    assert evaluate(spark, expected, parse_next_offset(F.col("text"))) == expected
