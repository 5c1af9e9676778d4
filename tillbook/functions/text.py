"""String column helpers and SQL quoting."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML special characters. The ampersand must come first to avoid double-escaping entities.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def quote_name(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named(name: str) -> Column:
    """Reference a column by its exact name, without treating dots as nested field access."""
    return F.col(quote_name(name))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_blank(text: Column) -> Column:
    """Return true if ``text`` is null, empty or contains only spaces."""
    return text.isNull() | (F.trim(text) == "")


def mask_text(text: Column, visible_chars: int = 4) -> Column:
    """Mask all but the last ``visible_chars`` characters with asterisks. Strings up to that length are fully masked."""
    length = F.length(text)
    suffix = F.when(
        length > visible_chars, F.right(text, F.lit(visible_chars))
    ).otherwise("")
    return F.lpad(suffix, length, "*")


def escape_html(text: Column) -> Column:
    """Escape HTML special characters in ``text``."""
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def list_flags(flags: dict[str, Column]) -> Column:
    """Return the comma-separated names of the flags that are true, or an empty string if none are."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in flags.items()]
    )


def format_template(template: str, *values: Column) -> Column:
    """Fill the ``{}`` placeholders in ``template`` in order. Returns null if any value is null."""
    prefix, *literals = template.split("{}")
    parts = [F.lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [value.cast("string"), F.lit(literal)]
    return F.concat(*parts)


def map_lookup(key: Column, mapping: Mapping[str, str | int]) -> Column:
    """Look up each row's ``key`` in ``mapping``. Returns null for missing keys."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )
