"""Reading trade payloads: bytes to text, lenient JSON parsing, event-time text to timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.schemas import PAYLOAD_SCHEMA, PAYLOAD_SCHEMA_WITH_CORRUPT

# ISO-8601 dates and date-times. A timestamp cast alone also reads one-digit fields, named
# zones, and time-only text as that time on the day of the run.
_ISO_8601 = (
    r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?\s?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\s*$"
)

# JSON strings take double quotes only; Spark's reader accepts single ones unless told not to.
_STRICT_QUOTES = {"allowSingleQuotes": "false"}


# A JSON number, and one given for a field that holds text.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_NUMBER_AS_TEXT = rf'"(trade_id|symbol|timestamp)"(\s*:\s*)({_NUMBER})(?=\s*[,}}])'


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text, without validation: invalid bytes never fail a batch."""
    return value.cast("string")


def parse_payload(raw: Column, keep_corrupt: bool = False) -> Column:
    """Parse a payload leniently into the declared five-field struct.

    Absent keys, JSON nulls and values of a type the field cannot take become null; unknown
    keys are ignored, a repeated key keeps its last value, and text after a complete object
    is ignored. Bare or quoted NaN and Infinity are read as such. With ``keep_corrupt`` the
    struct carries ``_corrupt_record``, set to the raw text whenever the record did not fully
    parse (cut-off text, a non-object, or a field of the wrong JSON type).

    A number given for a text field keeps its text: it is quoted first, as the parser would
    write 1.50 as 1.5.
    """
    schema = PAYLOAD_SCHEMA_WITH_CORRUPT if keep_corrupt else PAYLOAD_SCHEMA
    return F.from_json(_quote_numbers(raw), schema, _STRICT_QUOTES)


def _quote_numbers(raw: Column, any_case: bool = False) -> Column:
    return F.regexp_replace(raw, "(?i)" * any_case + _NUMBER_AS_TEXT, '"$1"$2"$3"')


def parse_leniently(raw: Column) -> Column:
    """Parse a payload whose producer got names or number formats wrong, into the same struct.

    Names match in any case; of several, the last counts. A price or volume may be a text that
    holds just a number. Null when the text does not begin with a complete JSON object.
    """
    entries = F.map_entries(F.from_json(_quote_numbers(raw, any_case=True), "map<string,string>", _STRICT_QUOTES))

    def last(name: str) -> Column:
        return F.try_element_at(F.filter(entries, lambda e: F.lower(e["key"]) == name), F.lit(-1))["value"]

    def number(name: str, form: str, kind: str) -> Column:
        text = F.regexp_replace(last(name), r"^\s+|\s+$", "")
        return F.when(text.rlike(f"^(?:{form})$"), F.translate(text, '"', "").try_cast(kind))

    return F.when(
        entries.isNotNull(),
        F.struct(
            last("trade_id").alias("trade_id"),
            last("symbol").alias("symbol"),
            # The parser hands over a bare NaN or Infinity in quotes.
            number("price", rf'{_NUMBER}|"?(?:NaN|[+-]?Infinity)"?', "double").alias("price"),
            number("volume", "-?(?:0|[1-9][0-9]*)", "int").alias("volume"),
            last("timestamp").alias("timestamp"),
        ),
    )


def event_time(text: Column) -> Column:
    """ISO-8601 event-time text to a timestamp in the session zone (UTC).

    An offset or ``Z`` is honoured, a space separator and date-only text (midnight) are
    accepted; anything else, such as ``bad``, epoch seconds or impossible dates, is null
    instead of failing the batch.
    """
    return F.when(text.rlike(_ISO_8601), text.try_cast("timestamp"))


def payload_keys(raw: Column) -> Column:
    """Distinct top-level key names of a payload that begins with one complete JSON object.

    Null when the text does not begin with a complete object. Trailing text is ignored and a
    key given twice is listed once.
    """
    return F.array_distinct(F.map_keys(F.from_json(raw, "map<string,string>", _STRICT_QUOTES)))
