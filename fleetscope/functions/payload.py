"""Decoding and typing of stream payloads: base64 JSON objects with loose typing.

Everything is a native expression: ``try_to_binary`` for base64,
``try_validate_utf8`` for the text, ``from_json`` into a string map for the
object. A string map keeps numeric strings such as ``"7.5"`` (a typed schema
would turn them into null) and tells an absent member from a JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.settings import (
    MAGNITUDE_LIMIT,
    MAX_EPOCH_S,
    MILLIS_THRESHOLD,
    MIN_EPOCH_S,
    REQUIRED_FIELDS,
)

# A number written as text: optional sign, digits with an optional point, and
# an optional exponent, with surrounding blanks allowed.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A number with a point or an exponent.
FRACTION_TEXT = r"^-?[0-9]+(\.[0-9]+([eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)$"
# Spark keeps the non-standard JSON literals as quoted text.
QUOTED_SPECIAL = r'^"(NaN|Infinity|-Infinity)"$'
# Private-use characters that stand around numbers, and for escapes, while a payload is parsed.
OPEN, CLOSE, SLASH, QUOTE = "\ue000", "\ue001", "\ue002", "\ue003"
# Texts with a number that Spark's JSON reader would write anew: exponents, trailing zeros, very long, large or small fractions.
REWRITTEN_NUMBER = r"[0-9][eE][-+0-9]|\.[0-9]+0[^0-9]|[0-9]{7}\.|0\.00|\.[0-9]{12}|-0|NaN|Infinity"
STRING_OR_NUMBER = r'("[^"]*+")|(-?(?:[0-9][0-9.eE+-]*+|NaN|Infinity))'

# One flat object of short strings without escapes and of short numbers without exponents. Each part is bounded or
# possessive, so that no text makes the match deep or slow. Control characters are listed one by one, as a list is
# matched by one lookup and a range is not.
_PLAIN = r'[^"\\' + "".join(f"\\x{code:02X}" for code in range(32)) + "]"
_VALUE = rf'(?:"{_PLAIN}{{0,200}}+"|(?:-(?!0[,}}]))?+(?:0|[1-9][0-9]{{0,17}}+)(?:\.[0-9]{{1,17}}+)?+)'
_MEMBER = rf'"{_PLAIN}{{0,100}}+": ?{_VALUE}'
FLAT_OBJECT = rf"\A\{{{_MEMBER}(?:, ?{_MEMBER}){{0,60}}+\}}\z"
# Values that need no further judgement, up to the end of the member.
FLAT_ID = r'"[^"]*+"|[0-9]++(?=[,}])'
FLAT_SECONDS = r"[0-9]++(?=[,}])"
FLAT_NUMBER = r"[-0-9.]++"


def decoded_text(data: Column | str) -> Column:
    """UTF-8 text of standard base64 (padding optional); null if either step fails."""
    c = F.col(data) if isinstance(data, str) else data
    return F.try_validate_utf8(F.try_to_binary(c, F.lit("base64")).cast("string"))


def json_members(text: Column | str) -> Column:
    """The top-level members of a text that is exactly one JSON object; null for any other text.

    Spark stops reading at the end of the first value, so the text is put into a
    list in front of a closing object that holds its own hash. Trailing text, further
    members, a second object or an extra bracket keep the list from having just those two.
    """
    c = F.col(text) if isinstance(text, str) else text
    seal = F.md5(c.cast("binary"))
    listed = F.concat(F.lit("["), c, F.lit(',{"seal":"'), seal, F.lit('"}]'))
    parsed = F.from_json(listed, "array<map<string,string>>", {"allowSingleQuotes": "false"})
    # A lambda over one element names the parsed value, so that it is computed once.
    whole = F.transform(F.array(parsed), lambda p: F.when((F.size(p) == 2) & (F.get(p, F.lit(1))["seal"] == seal), F.get(p, F.lit(0))))
    return whole[0]


def flat_member(text: Column, name: str, value: str) -> Column:
    """A member's value as written in a flat object; empty when the first member of that name has another form or there is none."""
    return F.regexp_extract(text, f'"{name}": ?((?:{value})?+)', 1)


def _marked_numbers(text: Column) -> Column:
    """JSON text whose number literals are strings between two marks, so that a parser keeps them as written.

    Escaped backslashes and quotes are set aside first; then a string is whatever stands
    between two quotes. A text that already holds a mark is left as it is, and so is one
    whose numbers a parser keeps anyway.
    """
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit(SLASH)), F.lit('\\"'), F.lit(QUOTE))
    tokens = F.regexp_replace(plain, STRING_OR_NUMBER, f"$1{OPEN}$2{CLOSE}")
    for found, put in ((OPEN + CLOSE, ""), (OPEN, '"' + OPEN), (CLOSE, CLOSE + '"'), (QUOTE, '\\"'), (SLASH, "\\\\")):
        tokens = F.replace(tokens, F.lit(found), F.lit(put))
    return F.when(text.rlike(REWRITTEN_NUMBER) & ~text.rlike(f"[{OPEN}-{QUOTE}]"), tokens).otherwise(text)


def _unmarked(value: Column) -> Column:
    """A member's text without the marks; numbers inside a list or object lose their quotes too."""
    nested = F.replace(F.replace(value, F.lit('"' + OPEN)), F.lit(CLOSE + '"'))
    return F.replace(F.replace(nested, F.lit(OPEN)), F.lit(CLOSE))


def payload_map(data: Column | str) -> Column:
    """The top-level members of the base64 JSON object as a string map.

    A string member maps to its text, a number to its literal as written, a
    boolean, list or object to its JSON text without blanks, a JSON null to null.
    Null when the data is not base64 of exactly one JSON object.
    """

    def members(text: Column) -> Column:
        own = text.rlike(f"[{OPEN}-{QUOTE}]")  # then the marks are the payload's
        return F.transform_values(
            json_members(_marked_numbers(text)), lambda _k, v: F.when(v.contains(OPEN) & ~own, _unmarked(v)).otherwise(v)
        )

    return F.transform(F.array(decoded_text(data)), members)[0]


def missing_fields(payload: Column | str, required: tuple[str, ...] = REQUIRED_FIELDS) -> Column:
    """The required members absent from the payload, in their fixed order.

    Plain conditional elements, so the expression stays inside generated code.
    """
    m = F.col(payload) if isinstance(payload, str) else payload
    return F.array_compact(F.array(*[F.when(~F.map_contains_key(m, k), F.lit(k)) for k in required]))


def vehicle_id_text(raw: Column, text: Column) -> Column:
    """A JSON string id as is, an integer as its digits; null for null, fractions, booleans, lists and objects.

    ``raw`` is the member's text from the string map and ``text`` the whole
    JSON object. In the map a fraction, boolean, list or object looks like a string
    that spells one; only for those rare texts is the object parsed again
    with a typed schema, which keeps the value only if it really has that kind.
    """

    def typed(kind: str) -> Column:
        return F.from_json(text, f"struct<vehicleId:{kind}>")["vehicleId"].isNotNull()

    not_text = (
        F.when(raw.isin("true", "false"), typed("boolean"))
        .when(raw.startswith("["), typed("array<string>"))
        .when(raw.startswith("{"), typed("map<string,string>"))
        .when(raw.rlike(FRACTION_TEXT) | raw.rlike(QUOTED_SPECIAL), typed("double"))
        .otherwise(F.lit(False))
    )
    return F.when(raw.isNotNull() & ~not_text, raw)


def numeric_text_value(raw: Column) -> Column:
    """The double of a JSON number or numeric string; null for any other text."""
    return F.when(raw.rlike(NUMERIC_TEXT), raw.try_cast("double"))


def usable_measure(value: Column, limit: float = MAGNITUDE_LIMIT) -> Column:
    """The value when finite and below ``limit`` in magnitude, else null."""
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(limit)), value)


def measure_value(raw: Column, limit: float = MAGNITUDE_LIMIT) -> Column:
    """A JSON number or numeric string that is finite and below ``limit``; else null."""
    return usable_measure(numeric_text_value(raw), limit)


def truncated_epoch(raw: Column) -> Column:
    """Timestamp text truncated toward zero to a whole number; null unless numeric."""
    numeric = F.when(raw.rlike(NUMERIC_TEXT), F.trim(raw))
    # Without an exponent the digits before the point are the answer, however many follow it.
    whole = F.regexp_replace(numeric, r"\..*$", "")
    plain = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))
    scaled = F.coalesce(
        numeric.try_cast("decimal(38,18)").try_cast("bigint"),
        numeric.try_cast("double").try_cast("bigint"),
    )
    return F.when(numeric.rlike("[eE]"), scaled).otherwise(plain)


def seconds_from_truncated(truncated: Column) -> Column:
    """Above 10^12 a value is milliseconds and is floor-divided by 1000 once (10^12 stays)."""
    # Decimal division by 1000 is exact, so floor() sees the true quotient.
    millis_to_seconds = F.floor(truncated.cast("decimal(20,0)") / F.lit(1000)).cast("bigint")
    return F.when(truncated > F.lit(MILLIS_THRESHOLD), millis_to_seconds).otherwise(truncated)


def valid_epoch(seconds: Column) -> Column:
    """Seconds within years 1 to 9999, the range of a timestamp; else null."""
    return F.when(seconds.between(MIN_EPOCH_S, MAX_EPOCH_S), seconds)


def epoch_from_text(raw: Column) -> Column:
    """Timestamp text to epoch seconds.

    Numbers and numeric strings are truncated toward zero; a result above
    10^12 is taken as milliseconds and floor-divided by 1000 once (exactly
    10^12 stays seconds). Anything else, or a result outside years 1 to 9999,
    gives null. Stage these steps as separate columns on large inputs, as
    ``classify_envelopes`` does, so each is computed once.
    """
    return valid_epoch(seconds_from_truncated(truncated_epoch(raw)))
