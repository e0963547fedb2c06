"""Strict parsing of uploaded CSV records.

``from_csv`` silently repairs stray quotes and pads short records, so the record grammar is
defined as a regular expression instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)

from shelfmatch.sources.schemas import JUDGED_COLUMNS

STATUS_OK = "ok"

# Matches one field and its trailing comma, anchored at the end of the previous match. A field is
# either quoted (with embedded quotes doubled) or unquoted (with no quotes or line breaks).
_NEXT_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",\r\n]*+),'
_COLUMN_TYPES = ("bigint", "string", "string", "string", "int", "double")


def parse_judged_records(records_df: DataFrame) -> DataFrame:
    """Parse the CSV ``record`` column, adding ``status`` and the six pair columns.

    The status is 'header', 'malformed', 'bad_id', 'bad_rating', 'bad_variance' or 'ok', whichever
    applies first. The pair columns are null unless it is 'ok'.
    """
    raw_fields = {
        name: get("_fields", index) for index, name in enumerate(JUDGED_COLUMNS)
    }
    typed_fields = {
        name: raw_fields[name].try_cast(dtype)
        for name, dtype in zip(JUDGED_COLUMNS, _COLUMN_TYPES)
    }
    status = (
        when(col("_fields") == lit(list(JUDGED_COLUMNS)), "header")
        .when(~size("_fields").eqNullSafe(len(JUDGED_COLUMNS)), "malformed")
        .when(
            ~_full_match(raw_fields["id"], "[0-9]+") | typed_fields["id"].isNull(),
            "bad_id",
        )
        .when(~_full_match(raw_fields["median_relevance"], "[1-4]"), "bad_rating")
        .when(
            ~_full_match(raw_fields["relevance_variance"], r"|[0-9]+(\.[0-9]+)?"),
            "bad_variance",
        )
        .otherwise(STATUS_OK)
    )
    return (
        with_fields(records_df, col("record"))
        .withColumn("status", status)
        .withColumns(
            {
                name: when(col("status") == STATUS_OK, value)
                for name, value in typed_fields.items()
            }
        )
        .drop("_fields")
    )


def with_fields(df: DataFrame, record: Column) -> DataFrame:
    """Add ``_fields``, an array of the CSV record's unquoted fields, or null if it is malformed."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_NEXT_FIELD_PATTERN), 1
    )
    is_well_formed = array_join("_fields", ",") == record
    fields = when(is_well_formed, transform("_fields", _unquote))
    return df.withColumn("_fields", raw_fields).withColumn("_fields", fields)


def _full_match(field: Column, pattern: str) -> Column:
    return field.rlike(rf"\A(?:{pattern})\z")


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
