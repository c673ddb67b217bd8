"""JSON access on top of Spark's VARIANT type.

A document is parsed once into a VARIANT (``try_parse_json``); every later
lookup is a binary path walk on that value instead of a new text parse.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def document(col: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL for NULL or malformed text."""
    return F.try_parse_json(F.col(col) if isinstance(col, str) else col)


# A number that a VARIANT would spell anew (2.0, 1e3, -0, or beyond 18 digits).
_RESPELLED = r"[:\[,]\s*(?:-?[0-9]+[.eE]|-0|-?[0-9]{19})"
# Everything up to the next number outside of strings, then that number.
_NEXT_NUMBER = (r'(?s)\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+")*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)')


def quoted_numbers(col: Column | str) -> Column:
    """JSON text with its numbers as strings, so that parsing keeps them as written.

    Text that is not JSON stays so, and text whose numbers survive parsing is unchanged.
    """
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.rlike(_RESPELLED), F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')).otherwise(text)


# Characters that a key inside a JSON path must not hold.
_NOT_IN_PATHS = re.compile(r'["\\?]')


def _at(variant: Column, segments: Sequence[str], kind: str = "variant") -> Column:
    if not segments:
        return variant if kind == "variant" else variant.try_cast(kind)
    return F.try_variant_get(variant, "$" + "".join(f'["{s}"]' for s in segments), kind)


def json_field(variant: Column, segments: Sequence[str], kind: str = "variant") -> Column:
    """Sub-value of a VARIANT at a path, as type ``kind``; NULL when the path is missing.

    A key that no JSON path can name is looked up in the object as a map.
    """
    plain: list[str] = []
    for seg in segments:
        if seg and not _NOT_IN_PATHS.search(seg):
            plain.append(seg)
            continue
        variant = F.try_element_at(_at(variant, plain).try_cast("map<string,variant>"), F.lit(seg))
        plain = []
    return _at(variant, plain, kind)


def json_scalar(variant: Column, segments: Sequence[str] = ()) -> Column:
    """Text of the scalar at a path.

    Strings come back unquoted, numbers and booleans as text. JSON null,
    objects, arrays, missing paths and unparsed documents give NULL.
    """
    value = json_field(variant, segments)
    is_container = F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)")
    return F.when(~is_container, value.cast("string"))


def with_document(df, column: str, keep=(), alias: str = "__doc", objects_only: bool = False,
                  exact_numbers: bool = False):
    """``keep`` columns plus the document of ``column`` parsed once, as
    ``alias``.

    The parse sits in a one-element generator, so later filters on the
    parsed value cannot be pushed below it and re-parse the text; every
    field read afterwards walks the same VARIANT. The row count is kept
    unless ``objects_only`` drops rows whose document is not a JSON object.
    ``exact_numbers`` parses numbers as strings that hold them as written.
    """
    text = quoted_numbers(column) if exact_numbers else column
    out = df.select(*keep, F.explode(F.array(document(text))).alias(alias))
    if objects_only:
        out = out.where(F.col(alias).try_cast("map<string,variant>").isNotNull())
    return out
