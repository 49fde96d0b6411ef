"""Split CSV text into records and fields.

Spark's CSV source cannot number a file's records or distinguish a short record from one with empty
fields, and ``from_csv`` parses one record at a time, so the exports are split with regular expressions.
The patterns use possessive quantifiers, which keeps matching time linear in the length of the text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote is special only at the start of a field. Embedded quotes are escaped by doubling; backslashes are literal.
_FIELD = r'(?:"(?:[^"]+|"")*+")?+(?:[^,\r\n]+|\r(?!\n))*+'
_LINE_END = r"(?:\r?\n|\z)"
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_BLANK_LINE_OR_RECORD = (
    rf"{_BYTE_ORDER_MARK}(?:[ \t]*+{_LINE_END}|({_FIELD}(?:,{_FIELD})*+){_LINE_END})"
)


def split_csv_records(content: Column) -> Column:
    """Split file content into records, dropping line endings and blank lines. Quoted line breaks are preserved."""
    return F.array_remove(
        F.regexp_extract_all(content, F.lit(_BLANK_LINE_OR_RECORD), 1), ""
    )


def split_csv_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. A field not enclosed in quotes is returned unchanged."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
