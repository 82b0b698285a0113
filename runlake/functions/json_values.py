"""Typed access to the top-level values of JSON object documents.

A document is parsed once with ``from_json(content, 'map<string,variant>')``.  Unlike a
string map this keeps each value's JSON type (so ``"50"`` and ``50`` differ, and ``true`` is
a boolean), and unlike a whole-document variant it tolerates the bare ``NaN`` that Python's
``json`` module writes.  Absent keys are SQL NULL; a JSON ``null`` is a variant null, so the
two stay apart.

``facet`` reads one value one way: its JSON kind, its JSON text, its Python text, its Python
``float``/``int`` casts or its JSON literal.  Only the readings a job asks for are built, and
all of it is evaluated in the JVM.
"""

from collections.abc import Iterable

from pyspark.sql import Column, functions as F

from runlake.functions.bind import let
from runlake.functions.numbers import json_float_text, python_float_text

OBJECT_MAP = "map<string,variant>"


def parse_object(content: Column) -> Column:
    """``map<string,variant>`` of a JSON object document; NULL when it is not an object.

    The parser itself ignores what follows a document.  As the only element of an array, a
    document with anything after it is no longer valid.  Of a repeated key the last value counts.
    """
    return let(only_element(F.from_json(F.concat(F.lit("["), content, F.lit("]")), f"array<{OBJECT_MAP}>")), _last_values)


def _last_values(doc: Column) -> Column:
    keys, entries = F.map_keys(doc), F.map_entries(doc)
    last = F.filter(entries, lambda e, i: F.size(keys) - F.array_position(F.reverse(keys), e["key"]) == i)
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(last)).otherwise(doc)


# A string token, and a number with everything before it that holds none.  Possessive, so that long texts need no stack.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NEXT_NUMBER = rf'(?s)\G((?:{_STRING}|[^"0-9-]|-(?!\d))*+)(-?\d[0-9.eE+-]*+)'


def written_numbers(content: Column) -> Column:
    """A JSON object document as a text map in which the top-level numbers keep the document's spelling."""
    quoted = F.regexp_replace(content, _NEXT_NUMBER, '$1"$2"')
    return let(only_element(F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<map<string,string>>")), _last_values)


def as_written(doc: Column, written: Column, part: str) -> Column:
    """``facet_map``, but with numbers as ``written_numbers`` gives them."""
    def value(key: Column, v: Column) -> Column:
        is_number = (F.schema_of_variant(v) != "STRING") & written[key].rlike(r"^-?\d")
        return F.when(is_number, written[key]).otherwise(facet(v, part))

    return F.transform_values(doc, value)


def only_element(items: Column) -> Column:
    """The element of an array of one; NULL for any other."""
    return let(items, lambda a: F.when(F.size(a) == 1, F.get(a, F.lit(0))))


def kind(v: Column) -> Column:
    """JSON kind of a variant value: string, int, float, bool, null, array, object; NULL if absent."""
    return let(F.schema_of_variant(v), _kind_of_type)


def _kind_of_type(t: Column) -> Column:
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("bool"))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("int"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("float"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("other"))
    )


_SHORT_ESCAPES = {'"': '\\"', "\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t", "\b": "\\b", "\f": "\\f"}


def _escaped_character(c: Column) -> Column:
    """One character as Python's json module writes it within a string."""
    code = F.ascii(c)
    beyond = code - 0x10000
    pair = F.format_string("\\u%04x\\u%04x", F.shiftright(beyond, 10) + 0xD800, beyond.bitwiseAND(0x3FF) + 0xDC00)
    short = F.create_map(*[F.lit(x) for item in _SHORT_ESCAPES.items() for x in item])
    return (F.when(c.isin(*_SHORT_ESCAPES), F.element_at(short, c)).when(code > 0xFFFF, pair)
            .when((code < 0x20) | (code > 0x7E), F.format_string("\\u%04x", code)).otherwise(c))


def json_quote(s: Column) -> Column:
    """A string as a JSON string literal, with everything but printable ASCII escaped."""
    escaped = F.array_join(F.transform(F.split(s, "", -1), _escaped_character), "")
    return F.concat(F.lit('"'), F.when(s.rlike(r'[^ -~]|["\\]'), escaped).otherwise(s), F.lit('"'))


_JSON_TOKEN = rf'{_STRING}|-?\d[0-9.eE+-]*|[^"]'


def spaced_json(compact: Column) -> Column:
    """Compact JSON of a nested value as Python's json module writes it."""
    def written(token: Column) -> Column:
        beyond_ascii = F.array_join(F.transform(F.split(token, "", -1), lambda c: F.when(F.ascii(c) > 0x7E, _escaped_character(c)).otherwise(c)), "")
        return (F.when(token.isin(",", ":"), F.concat(token, F.lit(" "))).when(token.rlike(r"^-?\d.*[.eE]"), json_float_text(token.try_cast("double")))
                .when(token.rlike("[^ -~]"), beyond_ascii).otherwise(token))

    return F.array_join(F.transform(F.regexp_extract_all(compact, F.lit(_JSON_TOKEN), F.lit(0)), written), "")


def struct_json(value: Column, doubles: Iterable[str]) -> Column:
    """JSON text of a struct, nulls kept; NaN and infinities of the fields named ``doubles`` are
    bare names, as Python writes them, and not texts."""
    text = F.to_json(value, {"ignoreNullFields": "false"})
    return F.regexp_replace(text, f'"({"|".join(doubles)})":"(NaN|-?Infinity)"', '"$1":$2')


FACETS = ("kind", "text", "py", "flt", "int", "num", "lit")


def facet(v: Column, part: str) -> Column:
    """One reading of a variant value; NULL when the value is absent.

    kind: JSON kind; text: as JSON shows it (strings unquoted, Python number spelling, NULL
    for null); py: Python ``str`` (None, True, 1.0, 1e-05); flt/int: Python ``float``/``int``
    casts (NULL where Python raises); num: JSON numbers and booleans only; lit: JSON literal.
    Only the reading asked for is built, so plans stay small however many fields a job reads.
    """
    if part not in FACETS:
        raise ValueError(f"unknown facet {part!r}")
    if part == "flt":
        # Spark's string-to-double cast trims and takes nan/inf names, like Python's float().
        return F.try_variant_get(v, "$", "double")
    if part == "int":
        # Numbers truncate and booleans give 0/1, like Python's int(); "2.7" as text fails.
        return F.try_variant_get(v, "$", "bigint")
    if part == "num":
        return F.when(F.schema_of_variant(v) != "STRING", F.try_variant_get(v, "$", "double"))
    if part == "kind":
        return kind(v)
    parts = F.struct(kind(v).alias("k"), F.try_variant_get(v, "$", "string").alias("s"),
                     F.try_variant_get(v, "$", "double").alias("d"), F.try_variant_get(v, "$", "boolean").alias("b"),
                     F.when(F.schema_of_variant(v).rlike("^(ARRAY|OBJECT)"), F.to_json(v)).alias("j"))
    return let(parts, lambda p: _text_facet(p, part))


def _text_facet(p: Column, part: str) -> Column:
    k, s, d, b, j = p["k"], p["s"], p["d"], p["b"], p["j"]
    if part == "text":
        return F.when(k.isin("string", "int", "bool"), s).when(k == "float", json_float_text(d)).otherwise(j)
    if part == "py":
        return (F.when(k.isin("string", "int"), s).when(k == "float", python_float_text(d))
                .when(k == "bool", F.when(b, F.lit("True")).otherwise(F.lit("False")))
                .when(k == "null", F.lit("None")).otherwise(j))
    return (F.when(k == "string", json_quote(s)).when(k == "null", F.lit("null"))
            .when(k.isin("int", "bool"), s).when(k == "float", json_float_text(d)).otherwise(spaced_json(j)))


def facet_map(doc: Column, part: str) -> Column:
    """The document as ``map<string, string-or-number>`` of one reading of every value."""
    return F.transform_values(doc, lambda key, v: facet(v, part))


def present(m: Column, key: str) -> Column:
    """True when the key exists in the document, even with a JSON null value."""
    return F.map_contains_key(m, F.lit(key))


def field(m: Column, key: str, part: str) -> Column:
    """One facet (kind, text, py, flt, int, num, lit) of a key's value; NULL when absent."""
    return facet(m.getItem(key), part)


def is_string(m: Column, key: str) -> Column:
    return field(m, key, "kind") == "string"
