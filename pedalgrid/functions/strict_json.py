"""Strict JSON parsing on top of ``from_json``.

``from_json`` ignores trailing text after a document, and parses ``true`` and ``"true"`` as the same string. Both
matter when validating messages, and one preprocessing step handles both: every string in the input is prefixed with a
marker character. A *value* in this module is a parsed field in that form, which starts with the marker if and only
if it was quoted. An unmarked sentinel field, which no input can contain, verifies where the document ended.

The parser rejects input nested about 1,000 levels deep or containing a number with over 1,000 digits, even in an
unused field. Such messages are treated as malformed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARKER = "~"
_STRING_BODY_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'
# Matches everything up to the next unquoted -0, which the parser would otherwise return as 0.
_NEGATIVE_ZERO_PATTERN = (
    r'\G((?:[^"-]++|"(?:[^"\\]++|\\.)*+"|(?<=[eE])-|-(?!0[\s,}\]]))*+)-0'
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_DIGITS_PATTERN = r"\A[0-9]+\z"


def with_expensive_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so Spark doesn't inline them into every filter that uses them."""
    return rows.select(
        "*",
        F.inline_outer(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def _with_parsed_document(
    rows: DataFrame, text: Column | str, object_type: str
) -> DataFrame:
    has_negative_zero = F.regexp(text, F.lit(r"-0[\s,}\]]"))
    normalized = F.coalesce(
        F.when(
            has_negative_zero, F.regexp_replace(text, _NEGATIVE_ZERO_PATTERN, "$1-0.0")
        ),
        text,
    )
    marked = F.regexp_replace(normalized, '"' + _STRING_BODY_PATTERN, f'"{_MARKER}$1')
    wrapped = F.concat(F.lit('{"pair":['), marked, F.lit(',{"end":1}]}'))
    parsed = F.from_json(
        wrapped, f"pair array<{object_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )
    # The parser continues after some syntax errors and reports them only in the corrupt-record field.
    is_well_formed = (
        "_parsed.corrupt IS NULL AND get(_parsed.pair, 1)['end'] IS NOT NULL"
    )
    return with_expensive_columns(rows, _parsed=parsed).selectExpr(
        "* EXCEPT (_parsed)",
        f"if({is_well_formed}, get(_parsed.pair, 0), NULL) AS document",
    )


def with_json_fields(
    rows: DataFrame, text: Column | str, field_names: Sequence[str]
) -> DataFrame:
    """Parse the named fields into a ``document`` struct; null if not a JSON object. Duplicate keys keep the last value."""
    fields_ddl = "".join(f"`{_MARKER}{name}`:string," for name in field_names)
    return _with_parsed_document(rows, text, f"struct<{fields_ddl}`end`:string>")


def with_json_entries(rows: DataFrame, text: Column | str) -> DataFrame:
    """Parse all entries into a ``document`` map, preserving order and duplicate keys; null if not a JSON object."""
    return _with_parsed_document(rows, text, "map<string,string>")


def field(name: str) -> Column:
    """Return the value of the named field in ``document``."""
    return F.col("document")[_MARKER + name]


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null if the value is not an array."""
    return F.when(value.startswith("["), F.from_json(value, "array<string>"))


def string(value: Column) -> Column:
    """Return the text of a quoted value, or null if it wasn't quoted."""
    return F.when(value.startswith(_MARKER), F.substr(value, F.lit(2)))


def to_json_text(value: Column) -> Column:
    """Serialize a value back to JSON text without markers."""
    quoted = F.regexp_replace(F.to_json(F.array(string(value))), r"\A\[|\]\z", "")
    unmarked = F.regexp_replace(
        value, '"' + _MARKER + "?" + _STRING_BODY_PATTERN, '"$1'
    )
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_MARKER), quoted)
        .otherwise(unmarked)
    )


def parse_unquoted_number(value: Column) -> Column:
    """Parse an unquoted number, stripping the quotes the parser adds when a number overflows to infinity."""
    return F.when(
        ~value.startswith(_MARKER), F.btrim(value, F.lit('"')).try_cast("double")
    )


def number(value: Column) -> Column:
    """Parse a quoted or unquoted number as a double."""
    quoted = F.trim(string(value))
    return F.coalesce(
        parse_unquoted_number(value),
        F.when(quoted.rlike(_NUMBER_PATTERN), quoted.try_cast("double")),
    )


def digits_or_null(text: Column) -> Column:
    """Return the text or unquoted value if it consists only of the digits 0-9, otherwise null."""
    return F.when(text.rlike(_DIGITS_PATTERN), text)
