"""Strict decoding of JSON object text against a declared field list.

``from_json`` alone is lenient in ways that matter here: it accepts trailing text after an object
and turns numbers, booleans or objects into text for string fields. The decoder keeps its speed
and adds the missing checks, all as native expressions:

* the text, trimmed, must start with ``{`` and be exactly one JSON value. That is so when its first ``}``
  is its last character; otherwise two ``json_array_length`` probes reject trailing text, which the JSON
  reader would ignore;
* ``from_json`` in permissive mode with a corrupt-record column parses the typed fields. A value
  of the wrong JSON type for an integer, number or boolean field (a string, a fraction for an
  integer, quoted ``"NaN"``) marks the record corrupt, and so do single-quoted strings;
* string fields are read as VARIANT and must be JSON strings (or null); arrays of strings must
  hold only strings; instants must be ISO-8601 text with an offset that parses, which no other JSON
  value reads like.

Field kinds: ``integer`` (JSON integer → BIGINT), ``number`` (any JSON number → DOUBLE),
``boolean``, ``string``, ``string_array`` and ``instant`` (ISO-8601 text with a UTC offset →
TIMESTAMP). A missing key and a JSON null both give NULL.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 date and time with seconds, optional fraction and a mandatory offset (Z or ±hh:mm).
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})(?![\s\S])"

CORRUPT = "_corrupt_record"

_READ_TYPE = {
    "integer": "bigint",
    "number": "double",
    "boolean": "boolean",
    "string": "variant",
    "instant": "string",
    "string_array": "array<variant>",
}
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


# Leading or trailing white space of any kind (spaces, tabs, line breaks, Unicode spaces).
SURROUNDING_SPACE = r"(?U)^\s+|\s+$"


def strip_space(text: Column) -> Column:
    """``text`` without surrounding white space; ``trim`` alone removes only spaces.

    The pattern tries every character of a text, so a text between braces is not searched.
    """
    bare = text.startswith("{") & text.endswith("}")
    return F.when(bare, text).otherwise(F.regexp_replace(text, SURROUNDING_SPACE, ""))


def is_single_json_value(text: Column) -> Column:
    """True when ``text`` (already trimmed) is exactly one JSON value with nothing after it."""
    wrapped = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    with_sentinel = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return (wrapped == 1) & (with_sentinel == 2)


def _ends_with_first_brace(text: Column) -> Column:
    """True when nothing can follow an object at the start of ``text``, if there is a whole one."""
    return F.instr(text, "}") == F.length(text)


def _is_text_or_null(variant: Column) -> Column:
    kind = F.schema_of_variant(variant)
    return variant.isNull() | kind.isin("STRING", "VOID")


def read_schema(fields: Sequence[tuple[str, str]]) -> str:
    """The ``from_json`` schema used to read the declared fields."""
    cols = [f"`{name}` {_READ_TYPE[kind]}" for name, kind in fields]
    return ", ".join([*cols, f"`{CORRUPT}` string"])


def decode_objects(
    df: DataFrame,
    text_col: str,
    fields: Sequence[tuple[str, str]],
    valid_col: str = "valid",
    prefix: str = "",
) -> DataFrame:
    """Add ``valid_col`` and one typed column per declared field (named ``prefix + field``).

    Validity and values come out of a one-element generator. A later filter on validity cannot
    be pushed below it, which would copy the parse into the filter and run it twice per row.
    """
    keep = [F.col(c) for c in df.columns]
    text = df.select(*keep, strip_space(F.col(text_col)).alias("__text"))
    parsed = text.select(
        *keep,
        F.col("__text").startswith("{").alias("__object"),
        F.when(_ends_with_first_brace(F.col("__text")), True)
        .otherwise(is_single_json_value(F.col("__text")))
        .alias("__single"),
        F.from_json(F.col("__text"), read_schema(fields), _JSON_OPTIONS).alias("__j"),
    )
    record = F.col("__j")
    valid = (
        F.coalesce(F.col("__object"), F.lit(False))
        & F.coalesce(F.col("__single"), F.lit(False))
        & record.isNotNull()
        & record[CORRUPT].isNull()
    )
    values = []
    for name, kind in fields:
        raw = record[name]
        if kind == "string":
            valid = valid & _is_text_or_null(raw)
            value = F.try_variant_get(raw, "$", "string")
        elif kind == "instant":
            value = F.try_to_timestamp(raw)
            valid = valid & (raw.isNull() | (raw.rlike(ISO_INSTANT) & value.isNotNull()))
        elif kind == "string_array":
            valid = valid & (raw.isNull() | F.forall(raw, _is_text_or_null))
            value = F.transform(raw, lambda item: F.try_variant_get(item, "$", "string"))
        else:
            value = raw
        values.append(value.alias(prefix + name))
    packed = F.struct(F.coalesce(valid, F.lit(False)).alias(valid_col), *values)
    return parsed.select(*keep, F.inline(F.array(packed)))


# A JSON string; possessive, so that long texts need no backtracking.
STRING = r'"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"'


def _member(name: str) -> str:
    """A regular expression for a member of that name whose value is no object or array."""

    def letter(c: str) -> str:  # JSON may also spell it by its code
        code = "".join(f"[{d}{d.upper()}]" if d.isalpha() else d for d in f"{ord(c):04x}")
        return rf"(?:{c}|\\u{code})"

    return rf'"{"".join(map(letter, name))}"\s*:\s*(?:{STRING}|[^\s"{{}}\[\],]++)'


def with_text_field(text: Column, name: str, value: str) -> Column:
    """The JSON object ``text`` with its key ``name`` set to the string ``value``.

    The rest stays as it is written: unknown keys, nulls, the digits of numbers. Keys of that name in
    inner objects are left alone. ``name`` consists of letters, digits and underscores, ``text`` starts
    with ``{``, and the old value, if any, is no object or array.
    """
    new = f"{json.dumps(name)}: {json.dumps(value)}"
    members = F.regexp_extract_all(text, F.lit(_member(name)), F.lit(0))
    around = F.split(text, _member(name))

    def opened(part: Column) -> Column:
        bare = F.regexp_replace(part, STRING, "")
        count = lambda signs: F.length(F.regexp_replace(bare, rf"[^{signs}]", ""))
        return count(r"{\[") - count(r"}\]")

    def outermost(n: Column) -> Column:
        before = F.slice(around, F.lit(1), n + 1)
        return F.aggregate(before, F.lit(0), lambda depth, part: depth + opened(part)) == 1

    set_members = F.transform(members, lambda m, n: F.when(outermost(n), F.lit(new)).otherwise(m))
    edited = F.array_join(
        F.transform(around, lambda part, n: F.concat(F.when(n > 0, F.get(set_members, n - 1)).otherwise(""), part)), ""
    )
    rest = F.substring(text, F.lit(2), F.length(text))
    comma = F.when(rest.rlike(r"^\s*}"), "").otherwise(", ")
    added = F.concat(F.lit("{" + new), comma, rest)
    held = F.exists(F.transform(members, lambda m, n: outermost(n)), lambda is_outer: is_outer)
    return F.when(held, edited).otherwise(added)
