"""JSON decoding and typing expressions built on Spark's VARIANT type.

Everything here returns a ``Column`` and stays inside the JVM: no Python UDF
is involved, so the expressions take part in whole-stage code generation.

Payloads are parsed with ``try_parse_json`` into a VARIANT, which keeps JSON
numbers exact (a double would round ``1234567890123456.78``). Bad JSON gives
null instead of failing the job, so errors become values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of text holding exactly one integer, surrounding white space allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# Calendar date as YYYY-MM-DD, nothing around it.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# ISO 8601 date-time, seconds and their fraction optional, with Z or a UTC offset (+hh:mm, +hhmm or +hh).
ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
)

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; null for text that is not exactly one JSON value.

    The parser stops after a complete value, whatever follows. So the text is
    parsed as the content of an array and of an object: no text with more than
    one value fits into both.
    """
    whole = F.try_parse_json(F.concat(F.lit('{"v":'), _c(text), F.lit("}"))).isNotNull()
    return F.when(whole, F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit("]"))), "$[0]", "variant"))


def is_object(v: Column) -> Column:
    """True when the VARIANT is a JSON object (cheap: no schema walk)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def json_type(v: Column) -> Column:
    """Upper-case type of a scalar VARIANT, e.g. 'STRING', 'BIGINT', 'DECIMAL(3,1)'.

    Objects and arrays report 'OBJECT' and 'ARRAY' without walking their content;
    JSON null reports 'VOID'; a missing value gives null.
    """
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(is_object(v), F.lit("OBJECT"))
        .when(is_array(v), F.lit("ARRAY"))
        .otherwise(F.schema_of_variant(v))
    )


def scalar_type(v: Column) -> Column:
    """Type of a VARIANT as ``schema_of_variant`` reports it ('STRING', 'BIGINT', 'OBJECT<...>').

    Cheaper in generated code than ``json_type``; meant for values that are
    normally scalars, such as the fields of a business object.
    """
    return F.schema_of_variant(v)


def is_container_type(t: Column) -> Column:
    return t.startswith("OBJECT") | t.startswith("ARRAY")


def is_number_type(t: Column) -> Column:
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def decode(text: Column | str) -> Column:
    """Decode a payload: parse JSON text, and parse once more when the top level is a JSON string.

    Gives null when the text (or the inner string) is not JSON. Inside a
    projection, prefer ``decode_parsed`` over a column that already holds
    ``parse(text)``, so the text is parsed once.
    """
    return decode_parsed(parse(text))


def decode_parsed(v: Column) -> Column:
    """``decode`` for a column that already holds the parsed text."""
    inner = F.try_variant_get(v, "$", "string")
    return F.when((~is_object(v)) & (F.schema_of_variant(v) == "STRING"), parse(inner)).otherwise(v)


def get(v: Column, path: str) -> Column:
    """Sub-value at a JSON path as a VARIANT; null when absent. JSON null stays a VARIANT null."""
    return F.try_variant_get(v, path, "variant")


def present(f: Column) -> Column:
    """True when a field exists and is not JSON null."""
    return f.isNotNull() & ~F.is_variant_null(f)


def as_text(f: Column) -> Column:
    """Field as text: strings as they are, other values as their JSON text; absent or null -> null."""
    return F.when(present(f), F.try_variant_get(f, "$", "string"))


# All before the next number (strings are passed over whole), and the number.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]|\\.)*+"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*+)'


def as_written(text: Column, v: Column, path: str) -> Column:
    """``as_text`` of the field at ``path``, with a number exactly as the JSON text has it (``12.50``, ``1e3``).

    ``v`` is the parsed ``text``. A VARIANT holds a number's value only. So where the field is a number that can be
    written in several ways, the text is parsed again with its numbers as strings.
    """
    f = get(v, path)
    t = F.schema_of_variant(f)
    several = is_number_type(t) & (t.startswith("D") | t.startswith("F") | (F.try_variant_get(f, "$", "double") == 0))
    quoted = F.try_parse_json(F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"'))
    return F.when(several, F.try_variant_get(quoted, path, "string")).otherwise(as_text(f))


def truthy(f: Column, t: Column | None = None) -> Column:
    """Python-style truthiness of a JSON value: null, '', 0, false, [] and {} are false.

    ``t`` is the value's ``json_type`` when already computed.
    """
    t = json_type(f) if t is None else t
    return (
        F.when(~present(f), F.lit(False))
        .when(t == "STRING", F.try_variant_get(f, "$", "string") != "")
        .when(t == "BOOLEAN", F.try_variant_get(f, "$", "boolean"))
        .when(is_number_type(t), F.try_variant_get(f, "$", "double") != 0)
        .when(is_container_type(t), ~F.to_json(f).isin("{}", "[]"))
        .otherwise(F.lit(True))
    )


def as_long(f: Column) -> Column:
    """Integer id: JSON integer, number (fraction dropped), true/false (1/0) or integer text."""
    return F.try_variant_get(f, "$", "bigint")


def carried_id(f: Column, t: Column | None = None) -> Column:
    """Event id carried by an envelope: a JSON integer (or a number without fraction),
    or text holding exactly an integer; anything else gives null."""
    t = json_type(f) if t is None else t
    text = F.try_variant_get(f, "$", "string")
    as_num = F.try_variant_get(f, "$", "decimal(38,18)")
    return (
        F.when(
            t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(f, "$", "bigint")
        )
        .when(
            is_number_type(t) & (as_num == F.floor(as_num)), F.try_variant_get(f, "$", "bigint")
        )
        .when((t == "STRING") & text.rlike(INTEGER_TEXT), F.trim(text).try_cast("bigint"))
    )


def as_money(f: Column, precision: int, t: Column | None = None) -> Column:
    """Number or decimal text, rounded half away from zero to two places; null when it does not fit."""
    t = json_type(f) if t is None else t
    return F.when(
        is_number_type(t) | (t == "STRING"),
        F.try_variant_get(f, "$", f"decimal({precision},2)"),
    )


def as_int_rounded(f: Column, t: Column | None = None) -> Column:
    """Number rounded half away from zero to an INT, or integer text."""
    t = json_type(f) if t is None else t
    text = F.try_variant_get(f, "$", "string")
    rounded = F.round(F.try_variant_get(f, "$", "decimal(38,27)"), 0)  # all digits, so it rounds once
    return (
        F.when(is_number_type(t), rounded.try_cast("int"))
        .when((t == "STRING") & text.rlike(INTEGER_TEXT), F.trim(text).try_cast("int"))
    )


def as_bounded_text(f: Column, width: int | None, t: Column | None = None) -> Column:
    """Text that fits a column of ``width`` characters.

    Trailing spaces are cut first. Numbers and booleans become their JSON text;
    objects and arrays are invalid, and so is text that is still too long. Without a ``width``, text is kept exactly.
    """
    t = json_type(f) if t is None else t
    text = F.when(~is_container_type(t) & (t != "VOID"), F.try_variant_get(f, "$", "string"))
    if width is None:
        return text
    return F.when(F.char_length(F.rtrim(text)) <= width, F.rtrim(text))


def as_date(f: Column, t: Column | None = None) -> Column:
    """A real calendar date written exactly as 'YYYY-MM-DD'."""
    t = json_type(f) if t is None else t
    text = F.when(t == "STRING", F.try_variant_get(f, "$", "string"))
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def as_instant(f: Column, t: Column | None = None) -> Column:
    """ISO 8601 date-time text with a UTC offset or Z, as a TIMESTAMP."""
    t = json_type(f) if t is None else t
    text = F.when(t == "STRING", F.try_variant_get(f, "$", "string"))
    return instant_from_text(text)


def instant_from_text(text: Column) -> Column:
    to_minute, rest = F.substring(text, 1, 16), F.substring(text, 17, 40)
    # Spark reads a time zone only after seconds.
    with_seconds = F.when(rest.startswith(":"), text).otherwise(F.concat(to_minute, F.lit(":00"), rest))
    return F.when(text.rlike(ISO_INSTANT), with_seconds.try_cast("timestamp"))
