"""Parse free-text dates with month names, ordinals, two-digit years, seasons and annotations.

Parenthesized notes, weekdays and times are ignored, and a range resolves to its start. The rest
must be one to three tokens, and a layout must match all of them, since a partial match would be a
guess. Day precedes month, even after a year, unless only the reverse is valid or the date is a
dashed yyyy-M-d. An invalid date yields null instead of falling back to month precision.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Start of the 100-year window for two-digit years. It is fixed so that reruns are deterministic.
FIRST_YEAR = 1975

# The English names of the months and weekdays, in calendar order.
_MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
_WEEKDAY_NAMES = "monday tuesday wednesday thursday friday saturday sunday".split()

# The start month of each broadcast season.
_SEASONS = {"winter": 1, "spring": 4, "summer": 7, "fall": 10, "autumn": 10}

_MONTHS = {
    form: n for n, name in enumerate(_MONTH_NAMES, start=1) for form in (name, name[:3])
}
_MONTHS["sept"] = 9

# Candidate token layouts, in order of precedence.
_DATE_LAYOUTS = (
    "day month year",
    "month day year",
    "year day month",
    "year month day",
    "month year",
    "season year",
    "year month",
    "year season",
    "year",
)
PRECISIONS = ("year", "season", "month", "day")

_MONTH_PATTERN = f"(?:{'|'.join(_MONTHS)})"
_WEEKDAY_PATTERN = "|".join(
    form for name in _WEEKDAY_NAMES for form in (name, name[:3])
)
_HOUR_PATTERN = r"(?:[01]?\d|2[0-3])"
_TIME_SUFFIX_PATTERN = r"(?: ?[ap]m\b)?(?: ?(?!oct|sept)(?:z|utc|[a-z]{1,3}t)\b)?(?: ?[+-]\d\d?(?::?\d\d)?\b)?"
_DASHED_DATE_PATTERN = r"^\d{4}-\d\d?-\d\d?\z"

# Applied in order to the lowercased text to strip everything but the date.
_REWRITE_RULES = (
    # Parenthesized notes, with up to one level of nesting.
    (r"\((?:[^()]++|\([^()]*+\))*+\)", " "),
    (r"(?U)\s+", " "),
    # Times and time zones. A dot-separated time only matches as a standalone token.
    (
        rf"(?:(?<=\d)t|\b){_HOUR_PATTERN}:[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?!\d){_TIME_SUFFIX_PATTERN}",
        " ",
    ),
    (rf"(?<![^ ,]){_HOUR_PATTERN}\.[0-5]\d{_TIME_SUFFIX_PATTERN}(?![^ ,])", " "),
    # Weekdays, filler words, ordinal suffixes and leftover separators.
    (rf"\b(?:{_WEEKDAY_PATTERN}|of)\b|(?<=\d)(?:st|nd|rd|th)\b", ""),
    (r"^[ ,./-]+|(?<![ ,.])[ ,.]++\z|(?<= ) +", ""),
    # Day, month and year ranges.
    (rf"^({_MONTH_PATTERN}\.? \d\d?) ?- ?\d\d?([ ,]+'?\d+)\z", "$1$2"),
    (rf"^({_MONTH_PATTERN})\.? ?- ?{_MONTH_PATTERN}([ ,.]+'?\d+)\z", "$1$2"),
    (r"^(\d{4})-\d{4}\z", "$1"),
    # A range of two dates, unless the dashes are separators within a single date.
    (r"^(?!\w+ - \w+ - \w+\z|(?:[a-z]+|[0-2]?\d|3[01]) - )(.+?) - .*", "$1"),
)

# Applied in order to the cleaned date to separate its tokens with single spaces.
_SPLIT_RULES = (
    (r"^(\d\d|\d{4})(\d\d)(\d\d)\z", "$1 $2 $3"),
    (r"[ ,./-]+", " "),
)


def with_free_text_date(
    df: DataFrame, name: str, text: Column, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Parse `text` into a struct column `name` with `date` and `precision`, both null on failure.

    A missing month or day defaults to 1, and a season maps to its first month. Two-digit years
    resolve to the 100-year window starting at `first_year`.
    """
    previous_step = F.col(name)
    tokens = F.split(F.trim(_apply_rewrites(previous_step, _SPLIT_RULES)), " ")
    tokenized = F.struct(
        tokens.alias("parts"),
        previous_step.rlike(_DASHED_DATE_PATTERN).alias("is_dashed"),
    )
    parsed_tokens = F.struct(
        F.size(previous_step["parts"]).alias("size"),
        previous_step["is_dashed"].alias("is_dashed"),
        *[
            _parse_date_part(previous_step["parts"], i, first_year).alias(f"part{i}")
            for i in range(3)
        ],
    )
    parsed_date = F.coalesce(
        F.when(
            previous_step["is_dashed"],
            _parse_with_layout(previous_step, "year month day"),
        ),
        *[_parse_with_layout(previous_step, layout) for layout in _DATE_LAYOUTS],
        F.expr("named_struct('date', date(NULL), 'precision', string(NULL))"),
    )
    for step in (
        _apply_rewrites(F.lower(text), _REWRITE_RULES),
        tokenized,
        parsed_tokens,
        parsed_date,
    ):
        df = df.withColumn(name, step)
    return df


def _apply_rewrites(text: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    for pattern, replacement in rules:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _parse_date_part(tokens: Column, position: int, first_year: int) -> Column:
    """Parse one token into candidate `year`, `season`, `month` and `day`, each null if invalid."""
    token = F.get(tokens, position)

    def parse_number(pattern: str) -> Column:
        return F.when(
            token.rlike(rf"^(?:{pattern})\z"),
            F.ltrim(token, F.lit("'")).try_cast("int"),
        )

    def lookup_month(months_by_name: dict[str, int]) -> Column:
        lookup = F.map_from_arrays(
            F.lit(list(months_by_name)), F.lit(list(months_by_name.values()))
        )
        return F.try_element_at(lookup, token)

    # A number that could be a day is parsed as a year only in third position or with an apostrophe.
    short_year = parse_number(r"'?\d\d" if position == 2 else r"'\d\d|3[2-9]|[4-9]\d")
    expanded_year = first_year + F.pmod(short_year - first_year, F.lit(100))
    return F.struct(
        F.coalesce(parse_number(r"(?!0000)\d{4}"), expanded_year).alias("year"),
        lookup_month(_SEASONS).alias("season"),
        F.coalesce(parse_number("0?[1-9]|1[0-2]"), lookup_month(_MONTHS)).alias(
            "month"
        ),
        parse_number(r"0?[1-9]|[12]\d|3[01]").alias("day"),
    )


def _parse_with_layout(parsed_tokens: Column, layout: str) -> Column:
    """Return a (date, precision) struct if the tokens form a valid date in `layout`, else null."""
    components = {
        unit: parsed_tokens[f"part{i}"][unit] for i, unit in enumerate(layout.split())
    }
    year = F.lpad(components["year"].cast("string"), 4, "0")
    month = components.get("month", components.get("season", F.lit(1)))
    day = components.get("day", F.lit(1))
    text = F.concat(
        year, F.lit("-"), month.cast("string"), F.lit("-"), day.cast("string")
    )
    date = F.when(parsed_tokens["size"] == len(components), text.try_cast("date"))
    precision = F.lit(max(components, key=PRECISIONS.index))
    return F.when(
        date.isNotNull(), F.struct(date.alias("date"), precision.alias("precision"))
    )
