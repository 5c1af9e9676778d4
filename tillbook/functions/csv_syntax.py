"""Column expressions that parse a line of text as a single RFC 4180 record.

Spark's CSV parser silently repairs malformed quoting and pads short lines. These expressions detect such
lines instead, so that they can be quarantined. All quantifiers are possessive, which keeps matching
linear and avoids stack overflows regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_BYTE_ORDER_MARK = r"^\x{FEFF}"
_SURROUNDING_WHITESPACE = r"(?U)^\s++|\s++\z"


def split_record(line: Column) -> Column:
    """Split ``line`` into fields, keeping their quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in a field from :func:`split_record`."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_header(line: Column) -> Column:
    """Parse a header line into trimmed, lowercase column names with spaces replaced by underscores.

    Return null if the quoting is malformed.
    """

    def normalize(field: Column) -> Column:
        return F.translate(
            F.lower(F.regexp_replace(unquote(field), _SURROUNDING_WHITESPACE, "")),
            " ",
            "_",
        )

    return F.transform(
        split_record(F.regexp_replace(line, _BYTE_ORDER_MARK, "")), normalize
    )
