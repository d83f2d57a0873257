"""Parse CSV text stored in a column.

``from_csv`` parses a single record and silently tolerates unclosed quotes and extra fields. Ingestion must
detect both, so records and fields are matched with regexes instead. Possessive quantifiers keep matching
time linear and stack depth constant, regardless of file or field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and dataframe tools export for missing values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Quoting starts only at the beginning of a field and ends at the next quote that is not escaped by doubling.
_OPENED_QUOTE = r'(?>"[^"]*(?:""[^"]*)*+)'
_QUOTED = rf'{_OPENED_QUOTE}"?+'
_RECORD = rf'(?:{_QUOTED})?+(?:[^"\r\n]+|(?<=,){_QUOTED}|"|\r(?!\n))*+'
_FIELD = rf"(?>(?:{_QUOTED})?[^,]*)"


def split_records(text: Column) -> Column:
    """Split CSV text into records in file order, preserving quoted line breaks and skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(rf"\G(?:\r?\n)*+(?!\z)({_RECORD})"), 1)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({_FIELD})"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape doubled quotes. Unquoted fields are unchanged."""
    stripped = F.regexp_replace(field, r'\A"((?:[^"]+|"")*+)"', "$1")
    return F.when(
        field.startswith('"'), F.replace(stripped, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text containing one or more records ends in an unclosed quoted field."""
    return text.rlike(rf'\A(?:[^"]+|(?<=[^,\n])"|{_OPENED_QUOTE}")*+"')


def count_fields(record: Column) -> Column:
    """Count the fields in a record, including empty ones."""
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    quote_aware_count = F.regexp_count(
        F.concat(F.lit(","), record), F.lit(rf"\G,{_FIELD}")
    )
    return F.when(record.contains('"'), quote_aware_count).otherwise(comma_count + 1)


def is_null_token(text: Column) -> Column:
    """Check whether ``text`` exactly matches one of ``NULL_TOKENS``."""
    return text.isin(*NULL_TOKENS)
