"""Strict JSON parsing with lenient typing.

Input that isn't exactly one well-formed object is rejected. Within a well-formed object, a field
of the wrong type becomes null without affecting other fields. Spark's parser does neither on its
own: it ignores trailing text, coerces numbers to strings and discards an array after one invalid
element. Fields are therefore parsed as variants first and cast afterwards.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, StringType, StructType

# Sentinel appended to wrapped input. The parser only reaches it if there is no trailing text.
# The sentinel and the wrapper key are random so that the input can't spoof them.
END_MARKER = f"_{secrets.token_hex(8)}"
WRAPPER_KEY = f"_{secrets.token_hex(8)}"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NONEMPTY_OBJECT_START_PATTERN = r'\A[ \t\r\n]*\{[ \t\r\n]*"'

# Match up to and including the next number that has an exponent or a large number of digits.
_INEXACT_NUMBER_PATTERN = r"-?(?:[\d.]++[eE]|[\d.]{20})"
_NEXT_INEXACT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_INEXACT_NUMBER_PATTERN})[-\d.]++)*+)([-+\d.eE]++)'

# One escaped non-ASCII character: a surrogate pair or a single non-surrogate code unit.
_NON_ASCII_ESCAPE_PATTERN = (
    r"(?i:\\ud[89ab]\w\w\\ud[c-f]\w\w|\\u(?!00[0-7]|d[89a-f])\w{4})"
)

# Maps the prefix of Spark's variant type name to the JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
    "VOI": "null",
}


def with_json_object(
    df: DataFrame, output_col: str, text: Column, field_names: Iterable[str] = ()
) -> DataFrame:
    """Add a struct column `output_col` with the top-level `field_names` of `text` as variants.

    The struct is null unless `text` is a single well-formed, non-empty JSON object. Other fields
    are validated but not materialized, which halves the cost. Duplicate keys keep the last value;
    for nested objects this requires a session setting, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields_ddl = ", ".join(
        [*(f"`{name}` variant" for name in field_names), f"{END_MARKER} boolean"]
    )
    wrapped = F.concat(
        F.lit(f'{{"{WRAPPER_KEY}":['), text, F.lit(f',{{"{END_MARKER}":true}}]}}')
    )
    parsed = F.from_json(
        F.when(text.rlike(_NONEMPTY_OBJECT_START_PATTERN), wrapped),
        f"{WRAPPER_KEY} array<struct<{fields_ddl}>>, fault string",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    )
    values = F.col(output_col)[WRAPPER_KEY]
    is_valid = (
        F.col(output_col)["fault"].isNull()
        & (F.size(values) == 2)
        & F.get(values, 1)[END_MARKER]
    )
    # The generator blocks predicate pushdown, so downstream filters can't trigger a second parse.
    parsed_df = df.withColumn(output_col, F.explode(F.array(parsed)))
    return parsed_df.withColumn(output_col, F.when(is_valid, F.get(values, 0)))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, array, object or null."""
    type_map = F.create_map(
        *[F.lit(text) for entry in _JSON_TYPES.items() for text in entry]
    )
    return F.try_element_at(type_map, F.substring(F.schema_of_variant(value), 1, 3))


def extract_typed(
    variant_col: str, data_type: DataType, path: str = "$", digits_as_text: bool = False
) -> Column:
    """Extract `path` from `variant_col` as `data_type`, with null for a mismatch at any level.

    Types are not coerced: `"7"` is not a number, `7.5` is not an integer, and `7` is not a string
    unless `digits_as_text` is set. Decimals are rounded half up; out-of-range numbers become null.
    """
    extract_sql = (
        f"try_variant_get({variant_col}, '{path}', '{_to_variant_schema(data_type)}')"
    )
    string_types = "'STRING', 'BIGINT'" if digits_as_text else "'STRING'"
    return F.expr(_build_cast_sql(extract_sql, data_type, string_types))


def quote_inexact_numbers(text: Column) -> Column:
    """Quote and mark the numbers in well-formed JSON that could lose precision as variants."""
    quoted = F.regexp_replace(
        text, _NEXT_INEXACT_NUMBER_PATTERN, f'$1"{END_MARKER}$2{END_MARKER}"'
    )
    return F.when(text.rlike(r"\d(?:[eE][-+\d]|[\d.]{19})"), quoted).otherwise(text)


def unquote_numbers(text: Column) -> Column:
    """Restore the original numeric literals quoted by `quote_inexact_numbers`."""
    return F.replace(F.replace(text, F.lit(f'"{END_MARKER}')), F.lit(f'{END_MARKER}"'))


def to_single_line_json(text: Column) -> Column:
    """Collapse well-formed JSON to a single line and unescape non-ASCII characters.

    The text is edited rather than parsed, which preserves field order and numeric literals.
    """

    def unescape(segment: Column) -> Column:
        decoded = F.decode(F.unhex(F.replace(segment, F.lit("\\u"))), "UTF-16BE")
        return F.when(
            segment.rlike(f"^{_NON_ASCII_ESCAPE_PATTERN}"), decoded
        ).otherwise(segment)

    # Unescaped line breaks can only occur between tokens, so they are safe to remove.
    line = F.regexp_replace(text, r"[\r\n][ \t]*", "")
    segments = F.regexp_extract_all(
        line, F.lit(rf"{_NON_ASCII_ESCAPE_PATTERN}{{1,64}}|\\.|[^\\]+"), 0
    )
    unescaped = F.array_join(F.transform(segments, unescape), "")
    return F.when(text.contains("\\u"), unescaped).otherwise(line)


def _to_variant_schema(data_type: DataType) -> str:
    """Return the DDL for `data_type` with every scalar type replaced by variant."""
    if isinstance(data_type, ArrayType):
        return f"array<{_to_variant_schema(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        fields = (
            f"`{field.name}` {_to_variant_schema(field.dataType)}"
            for field in data_type
        )
        return f"struct<{', '.join(fields)}>"
    return "variant"


def _build_cast_sql(value_sql: str, data_type: DataType, string_types: str) -> str:
    """Build SQL to cast the scalars of a `_to_variant_schema` value (about 60 per document)."""
    if isinstance(data_type, ArrayType):
        element_sql = _build_cast_sql("entry", data_type.elementType, string_types)
        return f"transform({value_sql}, entry -> {element_sql})"
    if isinstance(data_type, StructType):
        fields_sql = ", ".join(
            f"{_build_cast_sql(f'{value_sql}.`{field.name}`', field.dataType, string_types)} AS `{field.name}`"
            for field in data_type
        )
        return f"if({value_sql} IS NULL, NULL, struct({fields_sql}))"
    if isinstance(data_type, StringType):
        type_predicate = f"IN ({string_types})"
    elif isinstance(data_type, DecimalType):
        type_predicate = "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    else:
        type_predicate = "= 'BIGINT'"
    cast_sql = f"try_cast({value_sql} AS {data_type.simpleString()})"
    return f"if(schema_of_variant({value_sql}) {type_predicate}, {cast_sql}, NULL)"
