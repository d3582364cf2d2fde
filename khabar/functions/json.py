"""Strict reading of JSON text."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
           "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: Stands behind each text when it is parsed.  Every process draws its own, so that no text can hold it.
END = uuid.uuid4().hex


def _followed_by_end(text: Column, end: str) -> Column:
    """An array of the text and the mark.

    The parser stops behind the first whole value, and a text may close what it
    is put into.  Only if it is one JSON value is the mark the second element.
    """
    return F.concat(F.lit("["), text, F.lit(f",{end}]"))


def json_object(text: Column, fields: str) -> Column:
    """The ``fields`` of ``text``, or null unless all of it is one JSON object.

    A field whose value does not have the field's type is null; as ``string``, every value has its JSON text.
    """
    pair = F.from_json(_followed_by_end(text, f'{{"_end":"{END}"}}'), f"array<struct<{fields}, _end: string>>", OPTIONS)
    # As an element of an array, the pair is parsed once however often it is looked at.
    whole = F.filter(F.array(pair), lambda x: (F.size(x) == 2) & (F.get(x, 1)["_end"] == END))
    return F.get(F.get(whole, 0), 0)


def is_json(text: Column) -> Column:
    """Whether all of ``text`` is one JSON value."""
    pair = F.from_json(_followed_by_end(text, f'"{END}"'), "array<string>", OPTIONS)
    return F.exists(F.array(pair), lambda x: F.coalesce((F.size(x) == 2) & (F.get(x, 1) == END), F.lit(False)))
