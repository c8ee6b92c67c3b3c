"""JSON expressions over JSON text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_field_text(col: Column | str, key: str) -> Column:
    """One case-sensitive key of a JSON object as text (``3`` gives ``'3'``); NULL if absent."""
    return F.get_json_object(_col(col), f"$.{key}")


def json_string_array(col: Column | str) -> Column:
    """A JSON array of strings parsed to ``ARRAY<STRING>``; NULL for NULL or text that is not an array."""
    return F.from_json(_col(col), "array<string>")


def explode_json_strings(col: Column | str) -> Column:
    """One row per element of a JSON array of strings, repeats kept; NULL or ``[]`` gives no row."""
    return F.explode(json_string_array(col))


def explode_json_objects(col: Column | str, schema: str) -> Column:
    """One row per element of a JSON array of objects, parsed with ``schema`` (a struct DDL)."""
    return F.explode(F.from_json(_col(col), f"array<{schema}>"))


def json_array_size(col: Column | str) -> Column:
    """Number of elements of a JSON array: 0 for ``[]``, NULL for NULL or a non-array."""
    return F.json_array_length(_col(col))


def attachment_instance_ids(col: Column | str) -> Column:
    """Distinct ``InstanceId`` values (case-sensitive key) of a JSON array of attachment objects.

    Objects without the key, or with it spelled in another case, contribute nothing. NULL or
    unparsable text gives an empty array.
    """
    parsed = F.from_json(_col(col), "array<struct<InstanceId:string>>")
    ids = F.filter(F.transform(parsed, lambda a: a["InstanceId"]), lambda x: x.isNotNull())
    return F.coalesce(F.array_distinct(ids), F.array().cast("array<string>"))


def canonical_json_object(col: Column | str) -> Column:
    """A JSON object rewritten compactly with keys in ascending order and values of their own types.

    Key order and spacing of the input do not matter, so equal objects compare equal. NULL stays
    NULL and ``{}`` stays ``{}``. Non-ASCII text is kept as it is, not escaped. An object that
    repeats a key is not a valid one and gives NULL, as does text that is not JSON.
    """
    return F.to_json(F.try_parse_json(_col(col)))
