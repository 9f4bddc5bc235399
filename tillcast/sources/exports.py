"""Strict parsing of raw point-of-sale CSV exports. Malformed lines are quarantined, not coerced.

Spark's CSV reader tolerates stray quotes, accepts numbers such as ``1e3`` or ``+4`` and drops
whitespace-only lines. Files are therefore read as text, and each line is mapped to the export
schema using its own file's header. Columns may appear in any order, names are matched ignoring
ASCII case, and extra columns are ignored.
"""

import string

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, StringType

from tillcast.functions.literals import nested_literal
from tillcast.functions.predicates import all_not_null
from tillcast.operators.changes import get_latest_per_key
from tillcast.operators.joins import lookup_join
from tillcast.schema import EXPORT_TYPES, HOUSEHOLD, LINE, MISSING_TOKENS, build_schema
from tillcast.session import checkpoint

HEADER = ",".join(EXPORT_TYPES)
REQUIRED_COLUMNS = (HOUSEHOLD, "basket_id", "day_no", "commodity_desc")

# Status values for data lines.
BLANK = "blank"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"
VALID = "valid"
# Status values for files, determined by header validation.
LOADED, REFUSED = "loaded", "refused"

INGESTED_SCHEMA = build_schema(
    {
        "source_file": StringType(),
        **EXPORT_TYPES,
        **dict.fromkeys(["raw_text", "reason", "status"], StringType()),
    }
)

_INFERRED_TYPES = ("empty", "bigint", "double", "string")

# Possessive quantifiers prevent backtracking, so matching stays linear in the field length.
_CSV_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def read_export_lines(
    reader: DataFrameReader | DataStreamReader, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read files as one ``line_text`` row per line, with its ``source_file`` and ``split`` offset.

    LF, CR and CRLF all end a line by default. If ``line_sep`` is set, the other separators are
    treated as plain text. A leading byte order mark is dropped from each file.
    """
    return reader.text(path, lineSep=line_sep, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line_text"),
    )


def ingest_lines(lines_df: DataFrame, skip_invalid_files: bool = False) -> DataFrame:
    """Parse ``read_export_lines`` output into one row per file and one per non-empty data line.

    The input must contain whole files. Valid lines are cast to the export schema and get a
    ``line_id`` that preserves file order. Invalid lines keep their raw text and a rejection reason.

    A header that is malformed or lacks one of ``REQUIRED_COLUMNS`` raises ``ValueError``. With
    ``skip_invalid_files``, such a file instead produces only its file-level row, with the reason.
    """
    line_id = F.struct(
        "source_file", "split", F.monotonically_increasing_id().alias("position")
    )
    lines_df = lines_df.select("source_file", line_id.alias(LINE), "line_text")
    files_df = checkpoint(_parse_headers(lines_df))
    if not skip_invalid_files and (
        bad_file := files_df.filter(all_not_null("reason")).coalesce(1).first()
    ):
        raise ValueError(f"{bad_file.source_file}: {bad_file.reason}")

    layouts_df = files_df.filter(~all_not_null("reason")).select(
        "source_file", "header", "width", "places"
    )
    text, status = F.col("line_text"), F.col("status")
    data_df = lookup_join(lines_df, layouts_df, ["source_file"]).filter(
        ~text.isin("", F.col("header"))
    )
    parsed_df = parse_lines(data_df, by_header=True).select(
        "source_file",
        LINE,
        *EXPORT_TYPES,
        F.when(status != VALID, text).alias("raw_text"),
        F.when(status != VALID, status).alias("reason"),
        status,
    )
    # A header repeated mid-file is rejected as BAD_NUMBER, since it has text in numeric columns.
    is_duplicate = F.col("copy") > 1
    occurrences = F.sequence(
        F.lit(1), F.when(all_not_null("reason"), 1).otherwise(F.col("copies"))
    )
    headers_df = files_df.withColumn("copy", F.explode(occurrences)).select(
        "source_file",
        F.col("header").alias("raw_text"),
        F.when(is_duplicate, BAD_NUMBER).otherwise(F.col("reason")).alias("reason"),
        F.when(is_duplicate, BAD_NUMBER).otherwise(status).alias("status"),
    )
    return parsed_df.unionByName(headers_df, allowMissingColumns=True)


def parse_lines(lines_df: DataFrame, by_header: bool = False) -> DataFrame:
    """Parse ``line_text`` into typed export columns and add a validation ``status``.

    By default, lines must have the standard columns in the standard order. With ``by_header``, each
    row supplies its own layout: ``width`` is the expected field count, and ``places`` holds the
    field index of each export column, or -1 if it is absent.
    """
    typed_cols, error_conditions = [], []
    for name, data_type in EXPORT_TYPES.items():
        cast_expr = f"try_cast({name} AS {data_type.simpleString()})"
        typed_cols.append(F.expr(f"{cast_expr} AS {name}"))
        if data_type == DoubleType():
            error_conditions.append(
                f"{name} NOT RLIKE r'{_DECIMAL_PATTERN}' OR abs({cast_expr}) = double('inf')"
            )
        elif data_type != StringType():
            error_conditions.append(f"{name} NOT RLIKE r'{_INTEGER_PATTERN}'")
            error_conditions.append(f"{name} IS NOT NULL AND {cast_expr} IS NULL")
    status = (
        F.when(F.expr(" OR ".join(error_conditions)), BAD_NUMBER)
        .when(F.col("well_shaped"), VALID)
        .when(F.col("line_text") != "", BAD_SHAPE)
        .otherwise(BLANK)
    )
    untyped_df = _extract_columns(lines_df, by_header)
    return untyped_df.select(*lines_df.columns, *typed_cols, status.alias("status"))


def is_ingested(df: DataFrame) -> bool:
    """Return whether ``df`` has all ``INGESTED_SCHEMA`` columns and so may hold rejected lines."""
    return set(INGESTED_SCHEMA.names) <= set(df.columns)


def is_rejected() -> Column:
    """Return a predicate that matches the quarantined lines of an ingested table."""
    return F.col("status").isin(BAD_SHAPE, BAD_NUMBER)


def accepted(ingested_df: DataFrame) -> DataFrame:
    """Return the valid, typed lines of an ingested table with their source file."""
    return ingested_df.filter(F.col("status") == VALID).drop(
        "raw_text", "reason", "status"
    )


def get_quarantined_lines(ingested_df: DataFrame) -> DataFrame:
    """Return the source file, raw text and rejection reason of each quarantined line."""
    return ingested_df.filter(is_rejected()).select("source_file", "raw_text", "reason")


def build_file_report(ingested_df: DataFrame) -> DataFrame:
    """Count accepted and rejected lines per file, with the ``refused`` reason for skipped files."""
    status = F.col("status")
    return ingested_df.groupBy(
        "source_file", F.when(status == REFUSED, F.col("reason")).alias("refused")
    ).agg(
        F.count_if(status == VALID).alias("n_accepted"),
        F.count_if(is_rejected()).alias("n_rejected"),
    )


def validate_files(archive_df: DataFrame) -> DataFrame:
    """Count each archived file's data lines by status. Expects file_id, line_no and line_text."""
    is_data_line = F.col("line_no") != 1
    status_counts = [
        F.count_if(is_data_line & (F.col("status") == status)).alias(f"n_{status}")
        for status in (BLANK, BAD_SHAPE, BAD_NUMBER, VALID)
    ]
    return (
        parse_lines(archive_df)
        .groupBy("file_id")
        .agg(F.count_if(is_data_line).alias("n_lines"), *status_counts)
    )


def infer_types(archive_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each column of each archived file."""
    value = F.col("value")
    empty_rank, bigint_rank, double_rank, string_rank = range(len(_INFERRED_TYPES))
    type_rank = (
        F.when(value.isNull(), empty_rank)
        .when(~value.rlike(_DECIMAL_PATTERN), string_rank)
        .when(value.contains(".") | value.try_cast("bigint").isNull(), double_rank)
        .otherwise(bigint_rank)
    )
    return (
        _extract_columns(archive_df.filter(F.col("line_no") != 1))
        .filter("well_shaped")
        .select(
            "file_id", F.posexplode(F.array(*EXPORT_TYPES)).alias("position", "value")
        )
        .groupBy("file_id", "position")
        .agg(
            F.lit(list(EXPORT_TYPES))[F.col("position")].alias("column_name"),
            F.lit(list(_INFERRED_TYPES))[F.max(type_rank)].alias("inferred_type"),
            F.count(value).alias("n_values"),
            F.count_if(value.isNull()).alias("n_missing"),
        )
        .drop("position")
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header``, its occurrence count (``copies``) and its column layout."""
    # Collapse lines that mention no required column into one group to minimize the shuffle.
    text = F.col("line_text")
    keywords = (name.removesuffix("_no") for name in REQUIRED_COLUMNS)
    header = F.when(text.rlike(f"(?i){'|'.join(keywords)}"), text).otherwise("")
    negated_position = F.max(
        F.when(F.col(f"{LINE}.split") == 0, -F.col(f"{LINE}.position"))
    )
    candidates_df = lines_df.groupBy("source_file", header.alias("header")).agg(
        negated_position.alias("earliness"), F.count("*").alias("copies")
    )

    lower_header = F.translate("header", string.ascii_uppercase, string.ascii_lowercase)
    names = F.transform(
        _split_fields(lower_header),
        lambda name: F.regexp_replace(name, r"\Aday\z", "day_no"),
    )
    missing_cols = F.array_join(
        F.array_except(F.lit(list(REQUIRED_COLUMNS)), "names"), ", "
    )
    reason = F.when(~all_not_null("names"), "malformed header").when(
        missing_cols != "", F.concat(F.lit("missing columns: "), missing_cols)
    )
    export_cols = nested_literal(list(EXPORT_TYPES), "array<string>")
    field_indices = F.transform(
        export_cols, lambda name: F.array_position("names", name) - 1
    )
    return (
        get_latest_per_key(candidates_df, ["source_file"], "earliness")
        .withColumn("names", names)
        .withColumns(
            {"width": F.size("names"), "places": field_indices.cast("array<int>")}
        )
        .withColumn("reason", reason)
        .withColumn("status", F.when(all_not_null("reason"), REFUSED).otherwise(LOADED))
    )


def _extract_columns(lines_df: DataFrame, by_header: bool = False) -> DataFrame:
    """Add a ``well_shaped`` flag and the export columns as strings, null if missing or malformed.

    Each column is a separate expression. Unlike a higher-order function over the field array, this
    supports code generation and column pruning.
    """
    width, index_template = (
        ("width", "places[{}]") if by_header else (len(EXPORT_TYPES), "{}")
    )
    passthrough_cols = [*lines_df.columns, "well_shaped"]
    field_exprs = (
        f"if(well_shaped, get(fields, {index_template.format(index)}), NULL) AS {name}"
        for index, name in enumerate(EXPORT_TYPES)
    )
    nullify_exprs = (
        f"if({name} IN {MISSING_TOKENS}, NULL, {name}) AS {name}"
        for name in EXPORT_TYPES
    )
    return (
        _with_column_evaluated_once(
            lines_df, _split_fields(F.col("line_text")), "fields"
        )
        .withColumn("well_shaped", F.expr(f"size(fields) <=> {width}"))
        .selectExpr(*passthrough_cols, *field_exprs)
        .selectExpr(*passthrough_cols, *nullify_exprs)
    )


def _with_column_evaluated_once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a column via a generator, since Spark would inline a projection into every filter."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _split_fields(text: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if a quote is unclosed or misplaced."""
    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(rf"\G({_CSV_FIELD_PATTERN}),")
    )
    is_well_formed = text.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z")
    simple_split = F.when(~text.contains('"'), F.split(text, ","))
    return simple_split.when(is_well_formed, F.transform(raw_fields, _unquote))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
