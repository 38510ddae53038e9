"""JSON message encoding, decoding and type coercion as column expressions.

A flight message is one JSON object per record. Producers send every value as
a JSON string; consumers must still accept native JSON numbers, fill defaults
for absent values and set aside payloads that cannot be scored. Everything here
is built from Spark's JSON reader and SQL functions, so decoding runs in the
JVM on batch and streaming frames alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schema import (
    CONSUMER_LINE,
    DECODED_FIELDS,
    DELAYED_TEXT,
    MESSAGE_FIELDS,
    ON_TIME_TEXT,
    PRODUCER_LINE,
)

# Reasons a message is set aside instead of scored.
UNPARSEABLE = "unparseable"
BAD_VALUE = "bad_value"

_END = "__end__"
# A whole number without fraction or exponent, surrounding white space allowed.
_INT_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# A decimal number, optionally with exponent; rules out NaN, Infinity and '1,204'.
_DOUBLE_PATTERN = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"

TEXT_FIELDS = tuple(name for name, kind, _ in MESSAGE_FIELDS if kind == "string")


def encode_json(columns: Iterable[str]) -> Column:
    """One JSON object per row whose values are the columns cast to text.

    Nulls are written as JSON null (not dropped), integers in decimal, doubles
    with a decimal point (34.0) or NaN, dates as yyyy-MM-dd.
    """
    fields = [F.col(c).cast("string").alias(c) for c in columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def parse_payload(payload: Column | str, fields: Sequence[str] = DECODED_FIELDS) -> Column:
    """Parse a JSON payload into a struct with one field per requested key.

    Keys match exactly (case-sensitive); extra keys are ignored. Fields that
    hold carrier or airport codes are parsed as VARIANT, so that a boolean,
    array or object can be told apart from a string; all other fields are
    parsed as text, which gives a JSON number's digits as written. Payloads
    that are not exactly one JSON object give null.

    The payload is parsed as the first element of an array whose second one is
    an end mark, so anything beside the object shows up as further elements or
    as a missing mark.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    ddl = ", ".join(f"`{f}`: {'VARIANT' if f in TEXT_FIELDS else 'STRING'}" for f in [*fields, _END])
    marked = F.concat(F.lit("["), p, F.lit(f',{{"{_END}":"1"}}]'))
    parsed = F.from_json(marked, f"array<struct<{ddl}>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # Tested within a list of one, so that the payload is parsed once.
    whole = F.filter(F.array(parsed), lambda a: (F.size(a) == 2) & (F.get(a, F.lit(1))[_END] == "1"))
    return F.get(F.transform(whole, lambda a: F.get(a, F.lit(0))), F.lit(0))


def is_object(parsed: Column) -> Column:
    """True when the payload behind ``parsed`` is exactly one JSON object."""
    return parsed.isNotNull()


def _is_nested_or_boolean(kind: Column) -> Column:
    return (kind == "BOOLEAN") | kind.startswith("OBJECT") | kind.startswith("ARRAY")


def field_text(parsed: Column, name: str, payload: Column | str) -> Column:
    """The text of one decoded field: string content, number digits, 'true'/'false', or null."""
    value = parsed[name]
    if name not in TEXT_FIELDS:
        return value
    p = F.col(payload) if isinstance(payload, str) else payload
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .when((kind == "STRING") | (kind == "BOOLEAN"), F.variant_get(value, "$", "string"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.to_json(value))
        # A JSON number: read its digits from the text, as written.
        .otherwise(F.get_json_object(p, f"$.{name}"))
    )


def decoded_fields(parsed: Column, payload: Column | str,
                   fields: Sequence[str] = DECODED_FIELDS) -> list[Column]:
    """``is_object`` plus every requested field as text; all null when not an object."""
    ok = is_object(parsed)
    cols = [ok.alias("is_object")]
    for f in fields:
        cols.append(F.when(ok, field_text(parsed, f, payload)).alias(f))
    return cols


def _coerce_number(text: Column, kind: str, default) -> tuple[Column, Column]:
    """(value, bad) for a numeric message field given its decoded text."""
    missing = text.isNull() | (text == "")
    if kind == "int":
        digits = F.regexp_extract(text, _INT_PATTERN, 1)
        parsed = F.when(digits != "", digits.try_cast("int"))
        value = F.when(missing, F.lit(default).cast("int")).otherwise(parsed)
    else:
        digits = F.regexp_extract(text, _DOUBLE_PATTERN, 1)
        number = F.when(digits != "", digits.try_cast("double"))
        finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) != float("inf"))
        value = F.when(missing, F.lit(float(default))).when(finite, number)
    bad = ~missing & value.isNull()
    return value, bad


def known_integer(parsed: Column, name: str) -> Column:
    """A numeric field as int under the rules of :func:`coerced_fields`, null when missing or invalid."""
    return _coerce_number(parsed[name], "int", None)[0]


def coerced_fields(parsed: Column, payload: Column | str) -> tuple[list[Column], Column]:
    """Typed model fields and the error column for each message.

    Numeric fields take their default when absent, null or ''; otherwise a
    JSON number or a string holding one must be finite and, for int fields, a
    32-bit whole number without fraction or exponent. Code fields take '' when
    absent, null or a JSON number equal to zero, a string as is ('0' too) and any
    other number as its text. Booleans, arrays, objects and failed numbers make
    the message a ``bad_value``; a payload that is not one JSON object is
    ``unparseable``. Rejected rows get null fields.
    """
    ok = is_object(parsed)
    values: list[tuple[str, str, Column]] = []
    bad_flags: list[Column] = []
    for name, kind, default in MESSAGE_FIELDS:
        if kind == "string":
            raw = parsed[name]
            type_name = F.schema_of_variant(raw)
            bad = raw.isNotNull() & _is_nested_or_boolean(type_name)
            zero = (type_name != "STRING") & (F.try_variant_get(raw, "$", "double") == 0.0)
            value = F.coalesce(F.when(zero, F.lit(default)), field_text(parsed, name, payload), F.lit(default))
        else:
            value, bad = _coerce_number(parsed[name], kind, default)
        values.append((name, kind, value))
        bad_flags.append(F.coalesce(bad, F.lit(False)))
    any_bad = reduce(lambda a, b: a | b, bad_flags)
    error = (
        F.when(~ok, F.lit(UNPARSEABLE))
        .when(any_bad, F.lit(BAD_VALUE))
        .otherwise(F.lit(None).cast("string"))
    )
    cols = [F.when(error.isNull(), v).cast(kind).alias(n) for n, kind, v in values]
    return cols, error.alias("error")


def prediction_label(prediction: Column | str, delayed: str = DELAYED_TEXT,
                     on_time: str = ON_TIME_TEXT) -> Column:
    """Consumer label text for a 0/1 prediction: ``delayed`` for 1.0, else ``on_time``."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.when(p == 1.0, F.lit(delayed)).otherwise(F.lit(on_time))


def _template_args(values: dict[str, Column], missing: str) -> dict[str, Column]:
    return {k: F.coalesce(v.cast("string"), F.lit(missing)) for k, v in values.items()}


def _fill(template: str, values: dict[str, Column]) -> Column:
    """Fill ``{name}`` slots of a template with column values, left to right."""
    parts: list[Column] = []
    rest = template
    while "{" in rest:
        head, _, tail = rest.partition("{")
        name, _, rest = tail.partition("}")
        if head:
            parts.append(F.lit(head))
        parts.append(values[name])
    if rest:
        parts.append(F.lit(rest))
    return F.concat(*parts)


def consumer_line(origin: Column, dest: Column, carrier: Column, label: Column,
                  missing: str = "", template: str = CONSUMER_LINE) -> Column:
    """Route line with carrier and predicted label; a null value prints as ``missing``."""
    return _fill(template, _template_args(
        {"origin": origin, "dest": dest, "carrier": carrier, "label": label}, missing))


def producer_line(origin: Column, dest: Column, arr_delay: Column,
                  missing: str = "", template: str = PRODUCER_LINE) -> Column:
    """The producer's log line for a published flight: route and arrival delay."""
    return _fill(template, _template_args(
        {"origin": origin, "dest": dest, "arr_delay": arr_delay}, missing))
