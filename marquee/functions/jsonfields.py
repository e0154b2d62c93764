"""Reading provider payloads, which arrive as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(text: Column) -> Column:
    """The text's JSON object written anew, without escapes that hide text; NULL if it isn't just one object.

    The text is parsed as a field between others, so nothing may follow the object.
    """
    framed = F.concat(F.lit('{"body":'), text, F.lit(',"end":1}'))
    whole = F.try_parse_json(framed)
    body = F.try_variant_get(whole, "$.body", "variant")
    alone = F.try_variant_get(whole, "$.end", "int").isNotNull() & (F.size(F.json_object_keys(framed)) == 2)
    return F.when(alone & F.schema_of_variant(body).startswith("OBJECT"), F.to_json(body))


def scalar_field(text: Column, field: str) -> Column:
    """Field of a JSON object as text when it is a string, number or boolean; NULL otherwise.

    Strings give their content, numbers and booleans their JSON text; missing
    fields, JSON null, objects and arrays give NULL. A repeated field has its
    last value.
    """
    return scalar_of(F.try_parse_json(text), field)


def scalar_of(parsed: Column, field: str) -> Column:
    """:func:`scalar_field` of an object that is parsed already, for jobs that read many fields."""
    kind = F.schema_of_variant(F.try_variant_get(parsed, f"$.{field}", "variant"))
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY") | (kind == "VOID")
    return F.when(kind.isNotNull() & ~nested, F.try_variant_get(parsed, f"$.{field}", "string"))


def text_field(text: Column, field: str) -> Column:
    """Field of a JSON object as text (objects and arrays as their JSON text), NULL when absent; of a repeated field, the last."""
    return F.try_variant_get(F.try_parse_json(text), f"$.{field}", "string")
