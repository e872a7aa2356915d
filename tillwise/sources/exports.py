"""Readers for CRM purchase exports stored as Parquet tables or semicolon-delimited CSV files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    bit_xor,
    coalesce,
    col,
    concat,
    from_csv,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from tillwise.functions.dates import parse_day_first
from tillwise.functions.numbers import MONEY_TYPE, parse_money
from tillwise.functions.text import normalize_email
from tillwise.operators.joins import broadcast_if_small, lookup_join
from tillwise.operators.nested import with_column_no_pushdown
from tillwise.session import materialize
from tillwise.sources import schemas
from tillwise.sources.tables import (
    MissingColumnsError,
    project_columns,
    require_columns,
    scan_parquet,
    scan_text_lines,
)

EXPORT_COLUMNS = tuple(schemas.EXPORT_HEADINGS.values())
LOADED = "loaded"
HEADER = "header"
BLANK = "blank"

# A field is either fully quoted, with embedded quotes escaped by doubling, or contains no quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^";]*+)'
WELL_FORMED_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN}){{{len(EXPORT_COLUMNS) - 1}}}\z"
)
EXPORT_CSV_OPTIONS = {
    "sep": ";",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_purchases(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a raw purchase export, raising an error if a required column is missing.

    Columns are resolved by name, so order and extra columns do not matter; ``columns`` overrides names as ``{source
    name: target name}``. A Parquet export may store dates as timestamps, and its ``row_key`` defaults to file order.
    For ``csv``, ``path`` points to export files that each have their own header. Malformed lines are returned with
    null fields, and every row keeps its ``file_name``, ``file_id``, ``line_no`` and ``raw_text``.
    """
    if file_format == "csv":
        header_names = {
            target: source
            for source, target in (
                *schemas.EXPORT_HEADINGS.items(),
                *(columns or {}).items(),
            )
        }
        return _scan_export_files(
            spark, path, [header_names[name] for name in EXPORT_COLUMNS]
        )
    if file_format != "parquet":
        raise ValueError(f"purchases are read from parquet or csv, not {file_format}")

    source_schema = spark.read.parquet(path).schema
    source_names = {name: name for name in schemas.PURCHASES.names} | {
        target: source for source, target in (columns or {}).items()
    }
    require_columns(
        source_schema.names, [source_names[name] for name in EXPORT_COLUMNS], path
    )
    column_types = {field.name: field.dataType for field in schemas.PURCHASES}
    source_typed_columns = (
        name
        for name in ("row_key", "purchased_at", "amount")
        if source_names[name] in source_schema.names
    )
    column_types |= {
        name: source_schema[source_names[name]].dataType
        for name in source_typed_columns
    }
    read_schema = StructType(
        [
            StructField(source_names[name], data_type)
            for name, data_type in column_types.items()
        ]
    )
    source_df = spark.read.schema(read_schema).parquet(path)
    if source_names["row_key"] not in source_schema.names:
        source_df = source_df.withColumn(
            source_names["row_key"],
            struct("_metadata.file_path", "_metadata.row_index"),
        )
    purchases = project_columns(
        source_df, {source_names[name]: name for name in column_types}
    )
    return purchases.withColumn("amount", col("amount").try_cast(MONEY_TYPE))


def scan_export_lines(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw export lines from a Parquet table of lines or, for ``csv``, directly from the export files.

    For ``csv``, ``file_name`` is the full path, and rows also have ``modified_at`` and ``file_id``, a hash of the
    file's path and content.
    """
    if file_format == "parquet":
        return scan_parquet(spark, path, schemas.EXPORT_LINES)
    if file_format != "csv":
        raise ValueError(
            f"export lines are read from parquet or csv, not {file_format}"
        )
    lines = (
        scan_text_lines(spark, path)
        .drop("file_name")
        .withColumnRenamed("file_path", "file_name")
    )
    file_id = xxhash64("file_name", bit_xor(xxhash64("line_no", "raw_text"))).alias(
        "file_id"
    )
    return lookup_join(
        lines,
        broadcast_if_small(lines.groupBy("file_name").agg(file_id)),
        ["file_name"],
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse lines by position as exactly the eleven standard fields, regardless of the file's header.

    Adds the typed purchase columns and an ``outcome``: ``loaded``, ``header``, ``blank`` or the rejection reason.
    """
    fields = col("fields")
    outcome = (
        when(_is_blank(), BLANK)
        .when(_is_header(), HEADER)
        .when(fields.isNull(), "malformed")
        .when(col("purchase.email").isNull(), "no_email")
        .when(_get_field("purchased_at").isNull(), "no_date")
        .when(col("purchase.purchased_at").isNull(), "bad_date")
        .when(_get_field("amount").isNull(), "no_amount")
        .when(col("purchase.amount").isNull(), "bad_amount")
        .otherwise(LOADED)
    )
    parsed = with_column_no_pushdown(
        _parse_csv_fields(lines), "purchase", _build_purchase_struct()
    )
    return parsed.select(*lines.columns, "purchase.*", outcome.alias("outcome"))


def loaded_purchases(parsed: DataFrame) -> DataFrame:
    """Return the valid purchases from parsed lines, each with its source file and line number."""
    return parsed.filter(col("outcome") == LOADED).select(
        "file_name", "line_no", *EXPORT_COLUMNS
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the data lines that failed validation, with the rejection ``reason``."""
    rejected = parsed.filter(~col("outcome").isin(LOADED, HEADER, BLANK))
    return rejected.select(
        "file_name", "line_no", "raw_text", col("outcome").alias("reason")
    )


def find_incomplete_headers(lines: DataFrame) -> DataFrame:
    """Find files whose first line lacks expected column names, and list those in ``missing_columns``."""
    header_names = split(
        regexp_replace(coalesce("raw_text", lit("")), '["\ufeff]', ""), ";"
    )
    missing = array_except(lit(list(schemas.EXPORT_HEADINGS)), header_names).alias(
        "missing_columns"
    )
    return (
        lines.filter(col("line_no") == 1)
        .select("file_name", missing)
        .filter(size("missing_columns") > 0)
    )


def parse_file_headers(
    lines: DataFrame, required_columns: Sequence[str] = tuple(schemas.EXPORT_HEADINGS)
) -> DataFrame:
    """Parse the first line of each file as its header, returning one row per file.

    Each row has the ``header``, the indexes of the required columns in ``places``, and any absent ones in ``missing``.
    """
    first_lines = lines.groupBy("file_name").agg(
        F.min(struct("line_no", "line_id", "raw_text")).alias("first")
    )
    header = col("header")
    required = lit(list(required_columns))
    return first_lines.withColumn(
        "header", _split_csv_line(col("first.raw_text"))
    ).select(
        "file_name",
        col("first.line_id").alias("header_id"),
        "header",
        transform(
            required, lambda name: array_position(header, name).cast("int") - 1
        ).alias("places"),
        array_except(required, coalesce(header, array())).alias("missing"),
    )


def parse_lines_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the lines after each file's header, using the column positions from ``parse_file_headers``.

    Adds the typed purchase columns and an ``outcome``: ``malformed`` (invalid quoting, or a field count that differs
    from the header's), ``missing_heading``, ``incomplete`` (missing or invalid email, date or amount) or ``loaded``.
    """
    email, purchased_at, amount = (
        col("purchase")[name] for name in ("email", "purchased_at", "amount")
    )
    outcome = (
        when(col("fields").isNull(), "malformed")
        .when(size("missing") > 0, "missing_heading")
        .when(email.isNull() | purchased_at.isNull() | amount.isNull(), "incomplete")
        .otherwise(LOADED)
    )
    parsed = with_column_no_pushdown(
        _extract_fields_by_header(lines, headers), "purchase", _build_purchase_struct()
    )
    return parsed.select(*lines.columns, outcome.alias("outcome"), "purchase.*")


def _scan_export_files(
    spark: SparkSession, path: str, required_columns: Sequence[str]
) -> DataFrame:
    lines = scan_export_lines(spark, path, "csv")
    headers = materialize(parse_file_headers(lines, required_columns))
    invalid_header = headers.filter(size("missing") > 0).first()
    if invalid_header:
        raise MissingColumnsError(
            f"{invalid_header.file_name} lacks the required columns {', '.join(invalid_header.missing)}"
        )
    field_exprs = {name: _get_field(name) for name in EXPORT_COLUMNS} | {
        "amount": parse_money(_get_field("amount"), ",")
    }
    records = _extract_fields_by_header(lines.filter(~_is_blank()), headers).filter(
        ~col("split").eqNullSafe(col("header"))
    )
    return records.select(
        col("line_id").alias("row_key"),
        *(expr.alias(name) for name, expr in field_exprs.items()),
        col("modified_at").alias("exported_at"),
        "file_name",
        "file_id",
        "line_no",
        "raw_text",
    )


def _extract_fields_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the lines after each header, with all values in ``split`` and, if well-formed, the export columns in ``fields``."""
    data_lines = lookup_join(lines, broadcast_if_small(headers), ["file_name"]).filter(
        col("line_id") != col("header_id")
    )
    field_exprs = (
        get("split", col("places")[index]).alias(name)
        for index, name in enumerate(EXPORT_COLUMNS)
    )
    fields = when(array_size("split") == array_size("header"), struct(*field_exprs))
    return with_column_no_pushdown(
        with_column_no_pushdown(data_lines, "split", _split_csv_line(col("raw_text"))),
        "fields",
        fields,
    )


def _split_csv_line(text: Column) -> Column:
    """Split a line into any number of unquoted fields. Return null if it is null, empty or incorrectly quoted."""
    fields = regexp_extract_all(concat(text, lit(";")), lit(f"({_FIELD_PATTERN});"), 1)
    unquoted = transform(
        fields, lambda field: regexp_replace(field, r'\A"|"(")|"\z', "$1")
    )
    return when(
        (text != "") & text.rlike(rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z"),
        unquoted,
    )


def _build_purchase_struct() -> Column:
    typed_fields = {
        "email": normalize_email(_get_field("email")),
        "purchased_at": parse_day_first(_get_field("purchased_at")),
        "amount": parse_money(_get_field("amount"), ","),
    }
    return struct(
        *(
            typed_fields.get(name, _get_field(name)).alias(name)
            for name in EXPORT_COLUMNS
        )
    )


def _parse_csv_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` struct, null for malformed lines. The CSV parser alone would silently repair invalid quoting."""
    text = col("raw_text")
    schema = ", ".join(f"{name} string" for name in EXPORT_COLUMNS)
    return with_column_no_pushdown(
        lines,
        "fields",
        when(
            text.rlike(WELL_FORMED_LINE_PATTERN),
            from_csv(text, schema, EXPORT_CSV_OPTIONS),
        ),
    )


def _get_field(name: str) -> Column:
    return F.expr(f"nullif(fields.{name}, '')")


def _is_blank() -> Column:
    return col("raw_text").isNull() | col("raw_text").rlike(r"\A\s*\z")


def _is_header() -> Column:
    """Detect header lines by their first two column names rather than by position, since headers repeat within files."""
    first, second = list(schemas.EXPORT_HEADINGS)[:2]
    return col("raw_text").rlike(f'\\A\ufeff?"?{first}"?;"?{second}"?(;|\\z)')
