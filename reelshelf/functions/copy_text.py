"""Encode and decode PostgreSQL's COPY text format: one line per row, with tab-delimited fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, TimestampType

NULL = r"\N"

# Escape sequences for control characters. The backslash itself is handled separately.
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def to_copy_lines(table: DataFrame) -> DataFrame:
    """Serialize each row of `table` as a COPY line in a single `value` column."""
    fields = [
        encode_copy_field(table[column.name], column.dataType)
        for column in table.schema
    ]
    return table.select(F.concat_ws("\t", *fields).alias("value"))


def encode_copy_field(value: Column, data_type: DataType) -> Column:
    """Encode a scalar or string array as an escaped COPY field. Timestamps are always in UTC."""
    if isinstance(data_type, ArrayType):
        text = _to_array_literal(value)
    elif isinstance(data_type, TimestampType):
        epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
        utc_timestamp = F.timestamp_add("MICROSECOND", F.unix_micros(value), epoch)
        text = F.concat(utc_timestamp.cast("string"), F.lit("+00"))
    else:
        text = value.cast("string")
    if data_type.typeName() in ("string", "array"):
        for character, escape in {"\\": r"\\", **_ESCAPES}.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
    return F.coalesce(text, F.lit(NULL))


def split_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Split each line in `value` into the given string `columns`, without unescaping."""
    fields = lines.select(F.split("value", "\t").alias("fields"))
    return fields.select(
        *[F.col("fields")[i].alias(name) for i, name in enumerate(columns)]
    )


def decode_copy_field(field: Column) -> Column:
    """Unescape a COPY field, returning null for the null marker."""

    def unescape(segment: Column) -> Column:
        for character, escape in _ESCAPES.items():
            segment = F.replace(segment, F.lit(escape), F.lit(character))
        return segment

    segments = F.transform(F.split(field, r"\\\\"), unescape)
    return F.when(field != NULL, F.array_join(segments, "\\"))


def _to_array_literal(values: Column) -> Column:
    def quote(text: Column) -> Column:
        return F.concat(
            F.lit('"'), F.regexp_replace(text, r'["\\]', r"\\$0"), F.lit('"')
        )

    return F.concat(
        F.lit("{"), F.array_join(F.transform(values, quote), ",", "NULL"), F.lit("}")
    )
