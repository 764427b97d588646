"""Strict JSON parsing.

``from_json`` alone is too permissive for auditing: it ignores trailing content, returns partial
results for malformed documents, coerces ``42`` to a string, and treats null as a missing key. This
module tags every string and null before parsing, then reads all values as text. The resulting
*tagged values* preserve their JSON types; extract them with ``as_string`` and the other ``as_*``
helpers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix strings, including keys, with an underscore, and replace null with the string "null_".
_STRING_OR_NULL = r'(?s)"((?:[^"\\]++|\\.)*+)"?|(null)(?!\s*+:)'
_MARKED = '"$2_$1"'
_MARK = "_"
_MARKED_NULL = "null_"

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def decode_object(text: Column, *keys: str) -> Column:
    """Parse the given top-level keys as tagged values; null unless the text is one JSON object.

    Missing keys produce null fields. For duplicate keys, the last value is used.
    """
    return _decode(text, _struct(keys, _MARK)).cast(_struct(keys))


def decode_members(text: Column) -> Column:
    """Parse a JSON object into (``key``, tagged ``value``) pairs, keeping order and duplicates."""
    return F.transform(
        F.map_entries(_decode(text, "map<string, string>")),
        lambda entry: entry.withField("key", as_string(entry["key"])),
    )


def decode_rows(text: Column) -> Column:
    """Parse a JSON array of arrays into tagged values; return null for any other input."""
    return _decode(text, "array<array<string>>")


def encode_json_array(*values: Column) -> Column:
    """Serialize mixed-type values as a JSON array."""
    return F.to_json(F.array(*(value.cast("variant") for value in values)))


def as_object(value: Column, *keys: str) -> Column:
    """Extract the given keys from a tagged object as tagged values; return null for other types."""
    fields = F.from_json(value, _struct(keys, _MARK)).cast(_struct(keys))
    return F.when(value.startswith("{"), fields)


def as_string(value: Column) -> Column:
    """Extract a string from a tagged value; return null for other types."""
    return F.when(value.startswith(_MARK), F.substr(value, F.lit(2)))


def as_integer(value: Column) -> Column:
    """Extract an integer from a tagged value; return null for other types or on 64-bit overflow."""
    return F.when(is_integer(value), value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Extract a number from a tagged value as a double; return null for other types."""
    # The parser emits numbers that overflow a double as "Infinity", including the quotes.
    return F.btrim(value, F.lit('"')).try_cast("double")


def is_integer(value: Column) -> Column:
    """Check whether a tagged value is an integer of any size. ``1.0`` does not qualify."""
    return value.rlike(r"^-?[0-9]+\z")


def is_json_null(value: Column) -> Column:
    """Check whether a tagged value is JSON null."""
    return value == _MARKED_NULL


def _decode(text: Column, schema: str) -> Column:
    """Wrap text in an envelope and parse it in one pass; null unless it is one array or object.

    Only the envelope's keys are untagged, so the input cannot spoof them. They parse unchanged and
    without errors only if the input has no trailing content after its value.
    """
    tagged_json = F.regexp_replace(text, _STRING_OR_NULL, _MARKED)
    envelope = F.from_json(
        F.concat(F.lit('{"parts":{"values":['), tagged_json, F.lit('],"end":[]}}')),
        f"parts map<string, array<{schema}>>, damaged string",
        _STRICT,
    )

    def extract_single_value(parsed: Column) -> Column:
        values = parsed["parts"]["values"]
        keys_match = F.map_keys(parsed["parts"]) == F.lit(["values", "end"])
        return F.when(
            keys_match & parsed["damaged"].isNull() & (F.size(values) == 1), values[0]
        )

    return F.transform(F.array(envelope), extract_single_value)[0]


def _struct(keys: tuple[str, ...], prefix: str = "") -> str:
    return f"struct<{', '.join(f'`{prefix}{key}`: string' for key in keys)}>"
