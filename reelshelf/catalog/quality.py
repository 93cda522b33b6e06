"""Data quality checks on raw documents, run before a load repairs or rejects them.

Every check covers all rows, including duplicates, and identifies a row by its kind and `seq`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshelf.catalog import model, normalize
from reelshelf.catalog.integrity import raise_on_violations
from reelshelf.catalog.normalize import DATE_FIELDS, TIMESTAMP_FIELDS
from reelshelf.crawl.merge import first_copies, flag_duplicates
from reelshelf.functions.dates import detect_date_format, parse_date, parse_timestamp
from reelshelf.functions.free_dates import FIRST_YEAR, PRECISIONS, with_free_text_date
from reelshelf.functions.lists import genre_names, studio_ids
from reelshelf.functions.numbers import parse_counter
from reelshelf.operators.constraints import find_invalid_keys, find_orphan_rows
from reelshelf.operators.frames import union_all
from reelshelf.operators.skew import prepare_for_skew_join
from reelshelf.schemas import COUNTERS, TITLE_KEY
from reelshelf.sources.scratch import materialize
from reelshelf.sources.snapshots import Snapshot

_ROW_KEY = ["kind", "seq", "id"]

_STUDIO_ENTRY = "concat_ws(' ', entry.id, entry.name)"

_HAS_DUPLICATES = "array_compact({0}) != array_distinct(array_compact({0}))"

# Validation rules as {document field: {rejection reason: SQL condition}}.
_COMPLETENESS_RULES = {
    "alternative_titles": {"no_synonyms": "alternative_titles.synonyms IS NULL"},
    "statistics": {"no_statistics": "kind = 'anime' AND statistics.status IS NULL"},
}
_LINK_RULES = {
    "genres": {"repeated_genre": _HAS_DUPLICATES.format("genres.name")},
    "studios": {
        "repeated_studio": _HAS_DUPLICATES.format("studios.id"),
        "studio_without_id": "exists(studios.id, studio -> studio IS NULL)",
    },
}


def find_date_repairs(
    documents: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return start and end dates that aren't plain yyyy-M-d, with their format and parsed value."""
    raw_value = F.col("value")
    return (
        _unpivot_date_fields(documents)
        .select(
            *_get_finding_columns(),
            detect_date_format(raw_value, date_formats).alias("form"),
            parse_date(raw_value, date_formats).alias("parsed_date"),
        )
        .filter(F.col("form") != "full")
    )


def parse_free_text_dates(
    tables: Mapping[str, DataFrame], first_year: int = FIRST_YEAR
) -> DataFrame:
    """Leniently parse every start and end date in `tables`.

    Rows are keyed by table name (`source`), `seq` and `field`. `parsed_date` is null if the value
    has no year, is invalid or isn't a date. Two-digit years map to the 100 years from `first_year`.
    """
    combined = union_all(
        table.select(F.lit(name).alias("source"), *_ROW_KEY, *DATE_FIELDS)
        for name, table in tables.items()
    )
    raw_dates = normalize.unpivot_source_fields(
        combined, ["source", *_ROW_KEY], DATE_FIELDS
    )
    return with_free_text_date(
        raw_dates, "free", F.col("value"), first_year
    ).selectExpr(
        "source",
        "seq",
        "field",
        *TITLE_KEY,
        "value AS raw_value",
        "free.date AS parsed_date",
    )


def resolve_dates_by_vote(
    entries: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return the most frequent parsed date per title and date field in the free-text `entries`.

    Ties are broken by higher precision, then by earliest entry. `votes` counts the entries matching
    the result, `entries` all that have a value, and `unreadable` those that don't parse to a date.
    """
    votes = (
        with_free_text_date(
            _unpivot_date_fields(entries), "free", F.col("value"), first_year
        )
        .groupBy(*TITLE_KEY, "field", "free")
        .agg(F.count("*").alias("votes"), F.min("seq").alias("first_seq"))
    )
    precision_rank = f"array_position(array{PRECISIONS}, free.precision)"
    best = f"max(struct(votes, {precision_rank}, ~first_seq, free)) FILTER (WHERE free.date IS NOT NULL)"
    return (
        votes.groupBy(*TITLE_KEY, "field")
        .agg(
            F.expr(best).alias("best"),
            F.sum("votes").alias("entries"),
            F.expr("sum(if(free.date IS NULL, votes, 0))").alias("unreadable"),
        )
        .select(
            *TITLE_KEY, "field", "best.free.*", "best.votes", "entries", "unreadable"
        )
        .fillna({"votes": 0})
    )


def standardize_dates(
    documents: DataFrame, date_formats: Sequence[str] = (), first_year: int = FIRST_YEAR
) -> DataFrame:
    """Rewrite dates that only the lenient parser accepts as yyyy-MM-dd, so a load keeps them."""
    for field in DATE_FIELDS:
        unparsed = F.when(parse_date(F.col(field), date_formats).isNull(), F.col(field))
        standardized = F.coalesce(F.col("_free.date").cast("string"), field)
        documents = with_free_text_date(documents, "_free", unparsed, first_year)
        documents = documents.withColumn(field, standardized)
    return documents.drop("_free")


def find_nullified_values(
    documents: DataFrame, columns: Sequence[str], date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return each raw `value` for the given catalog columns that a load converts to null."""
    field, raw_value = F.col("field"), F.col("value")
    is_nullified = (
        F.when(field.isin(*TIMESTAMP_FIELDS), parse_timestamp(raw_value).isNull())
        .when(field.isin(*COUNTERS), parse_counter(raw_value).isNull())
        .when(field.isin(*DATE_FIELDS), parse_date(raw_value, date_formats).isNull())
    )
    for domain, allowed in model.FIXED_DOMAINS.items():
        is_nullified = is_nullified.when(field == domain, ~raw_value.isin(*allowed))
    return normalize.unpivot_source_fields(documents, _ROW_KEY, columns).filter(
        is_nullified.otherwise(raw_value == "")
    )


def find_cast_failures(documents: DataFrame) -> DataFrame:
    """Return the timestamp and viewer counter strings that fail to cast."""
    return find_nullified_values(documents, [*TIMESTAMP_FIELDS, *COUNTERS]).select(
        *_get_finding_columns()
    )


def build_quarantine(
    documents: DataFrame,
    duplicates: DataFrame,
    studios: DataFrame,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return the data that a load drops or nullifies, with its `reason`, `field` and `value`.

    This covers `duplicates`, invalid values, array entries with a duplicate or null key, and names
    that differ from the canonical one in `studios` (id, name). An array entry also has a 1-based
    `position`. Its value is the genre name, or the studio id and name.
    """
    duplicate_findings = duplicates.selectExpr(
        *_ROW_KEY, "'later_copy' AS reason", "'id' AS field"
    )
    columns = [*TIMESTAMP_FIELDS, *COUNTERS, *DATE_FIELDS, *model.ENUM_COLUMNS["anime"]]
    invalid_values = find_nullified_values(documents, columns, date_formats)
    findings = [
        duplicate_findings,
        invalid_values.withColumn("reason", F.lit("faulty_value")),
    ]
    findings.append(_find_invalid_entries(documents, "genre", "name", "entry.name"))
    if "studios" in documents.columns:
        findings.append(_find_invalid_entries(documents, "studio", "id", _STUDIO_ENTRY))
        findings.append(_find_discarded_studio_names(documents, studios))
    return union_all(findings)


def validate_documents(documents: DataFrame) -> DataFrame:
    """Add the `reasons` a strict load would reject each document, and the resulting `verdict`."""
    rules = {
        "repeated_id": "is_later_copy",
        **_get_applicable_rules(documents, _COMPLETENESS_RULES | _LINK_RULES),
    }
    validated = flag_duplicates(documents).withColumn("reasons", _evaluate_rules(rules))
    verdict = F.when(F.array_size("reasons") == 0, "accepted").otherwise("rejected")
    return validated.withColumn("verdict", verdict).drop("is_later_copy")


def write_validated_documents(
    documents: DataFrame, target: str, strict: bool = False
) -> DataFrame:
    """Write documents partitioned by verdict and kind. If `strict`, fail on any rejection."""
    snapshot = Snapshot(documents.sparkSession, target)
    snapshot.write(
        "documents", validate_documents(documents), partition_by=["verdict", "kind"]
    )
    written = snapshot.read("documents")
    if strict:
        rejected = written.filter(F.col("verdict") == "rejected")
        raise_on_violations(
            rejected.select(*_ROW_KEY, "reasons"), "documents were rejected"
        )
    snapshot.publish()
    return written


def find_key_violations(documents: DataFrame) -> DataFrame:
    """Return the null and duplicate primary keys that loading every row as is would produce."""
    studios = normalize.explode_studios(documents)
    studio_names = studios.select("id", "name").distinct()
    genres = documents.withColumn("genre_name", F.explode("genres.name")).dropna(
        subset="genre_name"
    )
    keys_by_table = [
        documents.selectExpr("kind AS table_name", "id AS title_id"),
        genres.selectExpr(
            "kind || '_genre' AS table_name", "id AS title_id", "genre_name"
        ),
        studios.selectExpr(
            "'anime_studio' AS table_name", "anime_id AS title_id", "id AS studio_id"
        ),
        studio_names.selectExpr("'studio' AS table_name", "id AS studio_id"),
    ]
    violations = union_all(
        find_invalid_keys(keys, keys.columns) for keys in keys_by_table
    )
    return violations.select(
        "table_name", "title_id", "studio_id", "genre_name", "records"
    )


def find_domain_violations(documents: DataFrame, domains: DataFrame) -> DataFrame:
    """Return each enum `value` that `domains` doesn't allow, with its `origin` and `field`."""
    values = normalize.unpivot_source_fields(
        documents, ["origin", *_ROW_KEY], model.ENUM_COLUMNS["anime"]
    )
    allowed = materialize(domains.withColumnRenamed("domain", "field"), "domains")
    return values.join(allowed, ["field", "value"], "left_anti")


def find_orphan_links(staged: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the orphan bridge rows of staged titles, one per parent missing from `documents`."""
    links = _explode_links(first_copies(staged))
    # Each bridge row has two foreign keys: one to its title and one to its genre or studio.
    foreign_keys = links.selectExpr(
        "kind || '_' || linked AS bridge",
        "id AS title_id",
        "linked_key",
        "stack(2, kind, string(id), linked, linked_key) AS (missing_parent, parent_key)",
    )
    titles = documents.selectExpr("kind AS missing_parent", "string(id) AS parent_key")
    parents = titles.union(_explode_links(documents).select("linked", "linked_key"))
    return find_orphan_rows(foreign_keys, parents).drop("parent_key")


def studio_conflicts(documents: DataFrame) -> DataFrame:
    """Return the studios with `several_names` or `no_id`, with the entry count for each name."""
    by_id_and_name = normalize.explode_studios(documents).groupBy("id", "name")
    name_counts = materialize(
        by_id_and_name.agg(F.count("*").alias("entries")), "studio-names"
    )
    conflicts = (
        name_counts.groupBy("id")
        .agg(F.count("name").alias("names"))
        .filter("names > 1")
    )
    problems = {
        "several_names": name_counts.join(conflicts, "id", "left_semi"),
        "no_id": name_counts.filter(F.col("id").isNull()),
    }
    return union_all(
        df.select(F.lit(problem).alias("problem"), "*")
        for problem, df in problems.items()
    )


def _find_invalid_entries(
    documents: DataFrame, entity: str, key: str, value_expr: str
) -> DataFrame:
    """Return the genre or studio array entries with a null or duplicate `key`."""
    keys = f"{entity}s.{key}"
    reason = f"""CASE
        WHEN entry.{key} IS NULL THEN '{entity}_without_{key}'
        WHEN array_position(keys, entry.{key}) <= index THEN 'repeated_{entity}'
    END AS reason"""
    return (
        documents.filter(f"{keys} != array_distinct(array_compact({keys}))")
        .selectExpr(
            *_ROW_KEY, f"{keys} AS keys", f"posexplode({entity}s) AS (index, entry)"
        )
        .selectExpr(
            *_ROW_KEY,
            reason,
            f"'{entity}s' field",
            f"{value_expr} value",
            "index + 1 position",
        )
        .filter("reason IS NOT NULL")
    )


def _find_discarded_studio_names(documents: DataFrame, studios: DataFrame) -> DataFrame:
    entries = documents.selectExpr(*_ROW_KEY, "posexplode(studios) AS (index, entry)")
    canonical = prepare_for_skew_join(
        studios.selectExpr("id AS studio_id", "name AS chosen_name")
    )
    name_mismatch = "entry.id = studio_id AND entry.name IS NOT NULL AND NOT entry.name <=> chosen_name"
    return entries.join(canonical, F.expr(name_mismatch), "left_semi").selectExpr(
        *_ROW_KEY,
        "'discarded_studio_name' AS reason",
        "'studios' AS field",
        f"{_STUDIO_ENTRY} AS value",
        "index + 1 AS position",
    )


def _get_finding_columns() -> list[Column | str]:
    return ["kind", "seq", "field", "id", F.col("value").alias("raw_value")]


def _unpivot_date_fields(documents: DataFrame) -> DataFrame:
    return normalize.unpivot_source_fields(documents, _ROW_KEY, DATE_FIELDS)


def _explode_links(documents: DataFrame) -> DataFrame:
    """Explode each document into one row (kind, id, linked, linked_key) per genre and studio."""
    keys_by_entity = {
        "genre": genre_names(),
        "studio": studio_ids().cast("array<string>"),
    }
    return union_all(
        documents.select(*TITLE_KEY, F.lit(entity), F.explode(keys)).toDF(
            *TITLE_KEY, "linked", "linked_key"
        )
        for entity, keys in keys_by_entity.items()
    )


def _get_applicable_rules(
    documents: DataFrame, rules_by_field: dict[str, dict[str, str]]
) -> dict[str, str]:
    """Return the rules for the fields present in the schema of `documents`."""
    applicable = [
        rules for field, rules in rules_by_field.items() if field in documents.columns
    ]
    return {reason: rule for rules in applicable for reason, rule in rules.items()}


def _evaluate_rules(rules: dict[str, str]) -> Column:
    return F.array_compact(
        F.array(*[F.when(F.expr(rule), reason) for reason, rule in rules.items()])
    )
