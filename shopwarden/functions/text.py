"""String expressions for trimming, default values, escaping and template rendering."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike, column
from shopwarden.policy import YES

# Code points with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# The ampersand must come first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}

# Replacements that convert Spark's form encoding (`url_encode`) to URL component encoding.
_FORM_TO_COMPONENT = {
    "+": "%20",
    "%21": "!",
    "%27": "'",
    "%28": "(",
    "%29": ")",
    "%7E": "~",
}


def trim_whitespace(text: ColumnLike) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: ColumnLike) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def or_empty(text: ColumnLike) -> Column:
    return F.coalesce(text, F.lit(""))


def default_if_empty(text: ColumnLike, default: Column | str) -> Column:
    """Replace null or empty strings with `default`. A `str` default is a literal, not a column name."""
    return F.coalesce(null_if_empty(text), F.lit(default))


def is_yes(flag: ColumnLike) -> Column:
    """Check whether a ledger flag is exactly 'Yes'. Never returns null."""
    return column(flag).eqNullSafe(YES)


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape_html(text: ColumnLike) -> Column:
    return _replace_all(column(text), _HTML_ENTITIES)


def encode_url_component(text: ColumnLike) -> Column:
    """Percent-encode a string as UTF-8, leaving only ASCII letters, digits and -_.!~*'() unescaped."""
    return _replace_all(F.url_encode(text), _FORM_TO_COMPONENT)


def to_printf_pattern(template: ColumnLike, placeholders: Iterable[str]) -> Column:
    """Convert a template with {name} placeholders to a `printf` pattern that takes arguments in the given order.

    `printf` substitutes in a single pass, so a value that looks like a placeholder is not expanded again.
    """
    specifiers = {
        f"{{{name}}}": f"%{position}$s"
        for position, name in enumerate(placeholders, start=1)
    }
    return _replace_all(column(template), {"%": "%%", **specifiers})


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns, skipping nulls."""
    return F.concat_ws(
        "",
        *[
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        ],
    )


def render_template(template_str: str, **values: Column) -> Column:
    """Replace each {name} placeholder with the matching keyword argument, or else the column of that name."""
    parts: list[Column | str] = []
    for literal, name, _, _ in Formatter().parse(template_str):
        parts.append(literal)
        if name:
            parts.append(values[name] if name in values else F.col(name))
    return concat_text(*parts)
