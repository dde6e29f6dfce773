"""Open-JSON column expressions.

Sections travel as JSON *text* whose fields are free-form, so every operator
reads them through Spark's variant type: ``try_parse_json`` gives NULL for
text that is not valid JSON, ``variant_get`` distinguishes a missing field
(SQL NULL) from a JSON null, and ``schema_of_variant`` tells text from other
values. Objects are patched through ``map<string, variant>`` so unknown fields
survive. All helpers build JVM-side expressions; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON text that starts an object (JSON allows leading white space).
OBJECT_START = r"^[ \t\n\r]*\{"
# A text of decimal digits, and the item that follows a text in the array that checks it.
_DIGITS = r"^[0-9]+\z"
_END = "~end~"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text) -> Column:
    """Variant of JSON text, NULL when the text is not one valid JSON value.

    The parser stops after the first value and ignores what follows. So the text is parsed as the
    first of two items of an array: anything after it breaks the array or moves the second item.
    An object that repeats a key is not valid.
    """
    both = F.try_parse_json(F.concat(F.lit("["), col_of(text), F.lit(f',"{_END}"]')))
    whole = (F.try_variant_get(both, "$[1]", "string") == _END) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def is_object_text(text) -> Column:
    """True when the text is valid JSON whose top value is an object."""
    t = col_of(text)
    return F.coalesce(parse(t).isNotNull() & t.rlike(OBJECT_START), F.lit(False))


def field(variant, name: str) -> Column:
    """The variant at ``$.name``: SQL NULL when missing, a variant null for JSON null."""
    return F.try_variant_get(col_of(variant), f"$.{name}", "variant")


def vtype(variant) -> Column:
    """Type name of a variant value (``STRING``, ``OBJECT<...>``, ``BOOLEAN``, ...)."""
    return F.schema_of_variant(col_of(variant))


def is_vnull(variant) -> Column:
    return F.coalesce(F.is_variant_null(col_of(variant)), F.lit(False))


def is_text(variant) -> Column:
    return F.coalesce(vtype(variant) == "STRING", F.lit(False))


def is_bool(variant) -> Column:
    return F.coalesce(vtype(variant) == "BOOLEAN", F.lit(False))


def is_object(variant) -> Column:
    return F.coalesce(vtype(variant).startswith("OBJECT"), F.lit(False))


def is_array(variant) -> Column:
    return F.coalesce(vtype(variant).startswith("ARRAY"), F.lit(False))


def is_number(variant) -> Column:
    t = vtype(variant)
    return F.coalesce(
        t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
        F.lit(False))


def json_type(variant) -> Column:
    """The JSON type of a value: string, number, boolean, array, object or null."""
    v = col_of(variant)
    return (F.when(is_vnull(v), "null").when(is_text(v), "string").when(is_bool(v), "boolean")
            .when(is_array(v), "array").when(is_object(v), "object").otherwise("number"))


def as_string(variant) -> Column:
    """The text of a JSON string value; NULL for any other value."""
    v = col_of(variant)
    return F.when(is_text(v), F.try_variant_get(v, "$", "string"))


def as_double(variant) -> Column:
    v = col_of(variant)
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def is_true(variant) -> Column:
    """True only for the JSON boolean ``true``."""
    v = col_of(variant)
    return F.coalesce(is_bool(v) & F.try_variant_get(v, "$", "boolean"), F.lit(False))


def exact_long(variant) -> Column:
    """A 64-bit integer from a JSON integer or a text of decimal digits, else NULL.

    Fractions, exponents and out-of-range values give NULL rather than a rounded key.
    """
    v = col_of(variant)
    s = F.try_variant_get(v, "$", "string")
    ok = F.when(is_text(v), s.rlike(_DIGITS)).otherwise(vtype(v) == "BIGINT")
    return F.when(ok, s.try_cast("bigint"))


def to_text(variant) -> Column:
    """JSON text of a variant (SQL NULL stays NULL)."""
    return F.to_json(col_of(variant))


def canonical(text) -> Column:
    """The one way to write a JSON value: keys in order, no spacing, ``35`` for ``35.0``; NULL for other text.

    Equal values give equal text, which can be hashed and compared across tables. Letter case and white space
    in strings, and the order of arrays, count. A number with an exponent equals only numbers written with one.
    """
    return to_text(parse(text))


def object_map(text) -> Column:
    """``map<string, variant>`` of a JSON object text; NULL for anything else."""
    return F.try_variant_get(parse(text), "$", "map<string,variant>")


def set_fields(text, values: dict[str, Column], drop: tuple[str, ...] = ()) -> Column:
    """JSON text of the object ``text`` with fields set (added or overwritten)
    and others removed; every other field is kept. NULL when ``text`` is not an object.

    Values are Columns of atomic types; a NULL value is written as JSON null.
    """
    names = list(values) + [d for d in drop if d not in values]
    kept = F.map_filter(object_map(text), lambda k, _v: ~k.isin(names))
    if values:
        pairs = []
        for name, value in values.items():
            pairs += [F.lit(name), _to_variant(value)]
        kept = F.map_concat(kept, F.create_map(*pairs))
    return F.to_json(kept)


def _to_variant(value: Column) -> Column:
    return value.cast("variant")
