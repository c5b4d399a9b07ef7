"""Strict JSON checks and typed member access as native Spark expressions.

Spark's JSON reader is lenient in ways that matter for validation: it stops
after the first value (so ``{"a":1}x`` parses), coerces numbers and objects
to text for string fields, and reads the string ``"NaN"`` as a double.  The
helpers below close those gaps with Spark's own JSON parser, so every check
stays inside the JVM:

* Single quotes are refused (``allowSingleQuotes=false``).
* Trailing content is refused by parsing the text twice, wrapped as
  ``[text]`` and as ``{"v": text}``.  Text after a complete first value
  breaks at least one of the two wrappers: a ``]`` closes the array early
  but is a syntax error in the object, a ``}`` the other way round, a
  comma adds a second array element, and anything else is a syntax error
  in both.
* Member kinds are read from ``VARIANT`` values, which keep the JSON token
  kind: strings stay strings, integer literals are ``BIGINT`` (or a
  ``DECIMAL(n,0)`` beyond 64 bits), literals with a fraction are
  decimals and exponents or NaN/Infinity are doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_WS = " \t\r\n"
# An object whose only braces and brackets outside string literals are its
# own outer pair.
_FLAT_OBJECT = r'^\{(?:[^"{}\[\]]++|"(?:[^"\\]++|\\.)*+")*+\}\z'

# A string literal, kept as group 1, or an object or array without others inside.
_STRING_OR_INNERMOST = (r'("(?:[^"\\]++|\\.)*+")|[{\[](?:[^"{}\[\]]++|"(?:[^"\\]++|\\.)*+")*+[}\]]')

_STRICT = {"allowSingleQuotes": "false"}
_CORRUPT = "_corrupt"


def strip_json_ws(text: Column) -> Column:
    """Text without surrounding JSON white space (space, tab, CR, LF)."""
    return F.btrim(text, F.lit(_JSON_WS))


def _wrapped_object(text: Column) -> Column:
    return F.concat(F.lit('{"v":'), text, F.lit("}"))


def _wrapped_array(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def single_object_members(text: Column, members: list[str]) -> Column:
    """Parse ``text`` as one strict JSON object; pick members as VARIANTs.

    Returns a struct ``<ok boolean, m struct<member variant ...>>``.  ``ok``
    is true when the text is exactly one JSON object with nothing after it;
    ``m`` holds the requested top-level members (a member that is absent is
    null).  Other members are skipped without being decoded.
    """
    fields = ", ".join(f"`{m}` variant" for m in members)
    opts = dict(_STRICT, columnNameOfCorruptRecord=_CORRUPT)
    parsed = F.from_json(_wrapped_object(text),
                         f"v struct<{fields}>, {_CORRUPT} string", opts)
    # A flat object (no braces or brackets outside its strings between the
    # outer pair) cannot be followed by anything; only other texts need the
    # array-wrapped parse, whose elements are decoded into empty structs.
    flat = strip_json_ws(text).rlike(_FLAT_OBJECT)
    outer = F.from_json(_wrapped_array(text), "array<struct<>>", _STRICT)
    single = F.when(flat, F.lit(True)).otherwise(F.size(outer) == 1)
    ok = (parsed.getField(_CORRUPT).isNull() & parsed.getField("v").isNotNull() & single)
    return F.struct(ok.alias("ok"), parsed.getField("v").alias("m"))


def is_json_value(text: Column) -> Column:
    """True when the text is exactly one strict JSON value of any kind."""
    opts = dict(_STRICT, columnNameOfCorruptRecord=_CORRUPT)
    as_object = F.from_json(_wrapped_object(text), f"v string, {_CORRUPT} string", opts)
    as_array = F.from_json(_wrapped_array(text), "array<string>", _STRICT)
    return F.coalesce(as_object.getField(_CORRUPT).isNull() & (F.size(as_array) == 1),
                      F.lit(False))


def array_size(text: Column) -> Column:
    """The number of elements of a text known to be one JSON array."""
    return F.size(F.from_json(text, "array<string>", _STRICT))


def is_object_text(text: Column) -> Column:
    """For text known to be one JSON value: is that value an object?"""
    return strip_json_ws(text).startswith("{")


def variant_kind(v: Column) -> Column:
    """JSON kind of a scalar VARIANT: STRING, BIGINT, DECIMAL(p,s), DOUBLE, ..."""
    return F.schema_of_variant(v)


def is_string_kind(kind: Column) -> Column:
    return kind == "STRING"


def is_numeric_kind(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def is_integer_kind(kind: Column) -> Column:
    """An integer literal inside 64 bits; larger ones become DECIMAL(n,0)."""
    return kind == "BIGINT"


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def as_bigint(v: Column) -> Column:
    return F.try_variant_get(v, "$", "bigint")


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _own_members(text: Column) -> Column:
    """An object's text without its outer braces and without nested objects and arrays.

    Each step removes the innermost ones; the parser admits 1,000 levels.
    """
    inner = F.regexp_replace(strip_json_ws(text), r"^\{|\}\z", "")
    openings = F.length(F.regexp_replace(inner, r"[^{\[]", ""))
    return F.aggregate(F.array_repeat(F.lit(0), F.least(openings, F.lit(1000))), inner,
                       lambda t, _: F.regexp_replace(t, _STRING_OR_INNERMOST, "$1"))


def number_text(v: Column, text: Column, member: str) -> Column:
    """A number member as ``text`` spells it: ``7.50`` stays ``7.50``, ``NaN`` has no quotes.

    A VARIANT holds only the value, so the literal is cut from the text:
    the last one after the object's own member of that name that has this value.
    """
    literal = rf'"{member}"\s*:\s*([-+]?(?:[0-9][0-9.eE+-]*|NaN|INF|Infinity))'
    literals = F.regexp_extract_all(_own_members(text), F.lit(literal), 1)
    same = F.filter(literals, lambda t: t.try_cast("double") == as_double(v))
    return F.coalesce(F.try_element_at(same, F.lit(-1)), F.btrim(F.to_json(v), F.lit('"')))


def text_of_string_or_number(v: Column, text: Column, member: str) -> Column:
    """A string member's text, or a number member's JSON text; else null."""
    kind = variant_kind(v)
    return F.when(is_string_kind(kind), as_string(v)) \
        .when(is_numeric_kind(kind), number_text(v, text, member))


def with_parsed(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Adds ``parsed`` as column ``name``, evaluated exactly once per row.

    The value passes through a one-row ``stack`` generator.  Spark pushes
    filters through projections by copying the projected expression into
    the filter, which would parse every line again for each condition on a
    derived field; filters on a generator's output stay above it, and
    ``stack`` is compiled with the rest of the stage.
    """
    staged = f"{name}__value"
    return (df.withColumn(staged, parsed)
            .select(*[F.col(f"`{c}`") for c in df.columns],
                    F.expr(f"stack(1, `{staged}`)").alias(name)))
