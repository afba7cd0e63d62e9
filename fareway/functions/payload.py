"""Decode, parse and type JSON ride payloads.

A payload is parsed once.  A field whose JSON value does not fit the ride
schema (text or a fraction in an integer field, text in a number field, a
number in a text field) is null while the other fields survive.  A null,
empty, malformed or non-object payload gives all fields null.  Everything
runs as built-in JVM expressions, with no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.schemas import RIDE_FIELDS, TIMESTAMP_COLUMNS

# Variant type names (as ``schema_of_variant`` spells them) that fit each
# Spark field type.  A JSON null fits every field and reads as null.
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_NUMBER_PREFIXES = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL"]

# ISO-8601 local date-time: date, T or one space, time, up to six fraction
# digits, no zone.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def decode_payload(value: Column | str) -> Column:
    """Binary message value as UTF-8 text (null stays null)."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _closing(text: Column) -> Column:
    return F.hex(F.xxhash64(text))


def _read_whole(text: Column, element: str, last: str) -> Column:
    """Read text that is exactly one JSON value, as an array of that value and a closing element.

    The text stands in an array before an element with a hash of the text.
    Nothing in the text can end the array early, or add an element, and still
    leave that hash in second place.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(last[0]), _closing(text), F.lit(last[1])), f"array<{element}>", _STRICT)


def valid_json(text: Column | str) -> Column:
    """True for text that is exactly one JSON value in valid UTF-8."""
    col = F.col(text) if isinstance(text, str) else text
    parts = _read_whole(col, "string", (',"', '"]'))
    closed = (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == _closing(col))
    return F.coalesce(closed & F.is_valid_utf8(col), F.lit(False))


def json_objects(df: DataFrame, text_col: str, out: str, schema: str) -> DataFrame:
    """Add ``out``: the fields of a text that is exactly one JSON object, read as ``schema``; else null.

    ``schema`` lists struct fields.  Of a repeated name the last value counts,
    but a number stays if what follows it isn't one.
    """
    text = F.col(text_col)
    parts = _read_whole(text, f"struct<{schema}, `_closing`: string>", (',{"_closing":"', '"}]'))
    # Later filters stay above the generator, so they don't parse the text again.
    parsed = df.select("*", F.explode_outer(F.array(parts)).alias("_parts"))
    closed = (F.size("_parts") == 2) & (F.get("_parts", F.lit(1))["_closing"] == _closing(text)) & F.is_valid_utf8(text)
    return parsed.withColumn(out, F.when(closed, F.get("_parts", F.lit(0)))).drop("_parts")


def _field_maps(text: Column) -> Column:
    return _read_whole(text, "map<string,variant>", (',{"_closing":"', '"}]'))


def _object_fields(parts: Column, text: Column) -> Column:
    closed = F.map_contains_key(F.get(parts, F.lit(1)), "_closing") & (
        F.get(parts, F.lit(1))["_closing"].cast("string") == _closing(text)
    )
    fields = F.get(parts, F.lit(0))
    names = F.map_keys(fields)
    last = F.filter(
        F.map_entries(fields), lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"])
    )
    single = F.when(F.size(F.array_distinct(names)) < F.size(names), F.map_from_entries(last)).otherwise(fields)
    return F.when((F.size(parts) == 2) & closed & F.is_valid_utf8(text), single)


def json_fields(text: Column | str, parts: Column | None = None) -> Column:
    """The fields of a text that is exactly one JSON object, as a map from name to variant; else null.

    Of a repeated name the last value counts.  ``parts`` is the parsed text, where it is there already.
    """
    col = F.col(text) if isinstance(text, str) else text
    return _object_fields(_field_maps(col) if parts is None else parts, col)


def with_json_fields(df: DataFrame, text: Column, out: str) -> DataFrame:
    """Add ``out``: the :func:`json_fields` of a text, which is parsed once however often they are used."""
    parsed = df.select("*", F.explode_outer(F.array(_field_maps(text))).alias("_parts"))
    return parsed.withColumn(out, json_fields(text, F.col("_parts"))).drop("_parts")


# The 26 letters whose case is ignored in field names.
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_new_fields(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add ``out``: the non-null fields of a JSON object that are no ride fields, as a map from name to variant.

    Names are compared and kept in lower case (A-Z only).  Of several
    spellings the last one with a value counts.  Objects without such fields,
    and texts that are no object, give null.
    """
    text, known = F.col(text_col), F.array(*[F.lit(n) for n, _ in RIDE_FIELDS])
    # The generator keeps the parsed text from being parsed again by each use below.
    parsed = df.select("*", F.explode_outer(F.array(_field_maps(text))).alias("_parts"))
    entries = F.transform(
        F.map_entries(_object_fields(F.col("_parts"), text)),
        lambda e: F.struct(F.translate(e["key"], _UPPER, _LOWER).alias("key"), e["value"].alias("value")),
    )
    named = parsed.withColumn(
        "_new",
        F.filter(
            entries,
            lambda e: ~F.array_contains(known, e["key"]) & (F.coalesce(F.schema_of_variant(e["value"]), F.lit("VOID")) != "VOID"),
        ),
    )
    names = F.transform("_new", lambda e: e["key"])
    last = F.filter("_new", lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
    return named.withColumn(out, F.when(F.size("_new") > 0, F.map_from_entries(last))).drop("_parts", "_new")


def _read_as(spark_type: T.DataType) -> str:
    # A number is read only from a JSON number that fits; text could come from any value.
    return "variant" if isinstance(spark_type, T.StringType) else spark_type.simpleString()


def parse_ride_payloads(
    df: DataFrame, text_col: str, keep: Iterable[str] = (), names: Iterable[str] | None = None
) -> DataFrame:
    """Replace a JSON text column by its ride fields, keeping ``keep``.

    One JSON pass reads the fields in ``names`` (all by default), matching
    names exactly; other fields are skipped by the parser.  Ride times stay
    text; :func:`read_timestamps` converts them.
    """
    keep, names = list(keep), None if names is None else set(names)
    wanted = [(n, t) for n, t in RIDE_FIELDS if names is None or n in names]
    schema = ", ".join(f"`{name}`: {_read_as(dtype)}" for name, dtype in wanted)
    parsed = json_objects(df.select(F.col(text_col).alias("_text"), *keep), "_text", "_ride", schema)
    fields = parsed.select(*[F.col(f"_ride.{n}").alias(n) for n, _ in wanted], *keep)
    return fields.select(
        *[
            F.when(F.schema_of_variant(n) == "STRING", F.variant_get(n, "$", "string")).alias(n)
            if _read_as(dtype) == "variant" else n
            for n, dtype in wanted
        ],
        *keep,
    )


def read_timestamp(text: Column | str) -> Column:
    """ISO-8601 local text (T or space, optional fraction) as a UTC timestamp.

    Any other text, and impossible dates, give null.
    """
    col = F.col(text) if isinstance(text, str) else text
    # The appended zone makes the reading independent of the session time zone.
    return F.when(col.rlike(TIMESTAMP_PATTERN), F.concat(col, F.lit("Z")).try_cast("timestamp"))


def timestamp_text_invalid(text: Column | str) -> Column:
    """True for non-null text that :func:`read_timestamp` cannot read."""
    col = F.col(text) if isinstance(text, str) else text
    return col.isNotNull() & read_timestamp(col).isNull()


def read_timestamps(df: DataFrame, columns: Iterable[str] = TIMESTAMP_COLUMNS, strict: bool = False) -> DataFrame:
    """Convert ride time text columns to timestamps, each from its own text.

    Lenient mode sets unreadable text to null.  Strict mode fails the job on
    the first unreadable value instead.
    """
    columns = list(columns)
    if strict:
        converted = {
            c: F.when(timestamp_text_invalid(c), F.raise_error(F.concat(F.lit(f"unreadable {c}: "), F.col(c)))).otherwise(
                read_timestamp(c)
            )
            for c in columns
        }
    else:
        converted = {c: read_timestamp(c) for c in columns}
    return df.withColumns(converted)


QUARANTINE_REASONS = ["null", "empty", "malformed", "not_object", "missing_field", "wrong_type"]


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.LongType):
        return "integer"
    if isinstance(dtype, T.DoubleType):
        return "number"
    return "text"


def _fits_kind(json_type: Column, kind: Column) -> Column:
    number = F.lit(False)
    for p in _NUMBER_PREFIXES:
        number = number | json_type.startswith(p)
    return (
        json_type.isNull()  # a JSON null
        | (json_type == F.lit("VOID"))
        | ((kind == F.lit("integer")) & json_type.isin(*_INTEGER_TYPES))
        | ((kind == F.lit("number")) & number)
        | ((kind == F.lit("text")) & (json_type == F.lit("STRING")))
    )


def quarantine_reason(value: Column | str, fields: Column | None = None) -> Column:
    """Why a binary message value is not a usable ride, or null when it is.

    The first true reason wins, in the order of ``QUARANTINE_REASONS``.  The
    payload's top level is read once as a map of field name to value, and
    one higher-order check walks its entries, so the expression stays small
    whatever the number of ride fields.  Of a repeated field the last value
    counts, as in staging.  ``fields`` are the payload's :func:`json_fields`,
    where they are there already.
    """
    raw = F.col(value) if isinstance(value, str) else value
    text = decode_payload(raw)
    fields = json_fields(text) if fields is None else fields
    names = F.array(*[F.lit(n) for n, _ in RIDE_FIELDS])
    kinds = F.create_map(*[x for n, t in RIDE_FIELDS for x in (F.lit(n), F.lit(_kind(t)))])
    missing = F.size(F.array_except(names, F.map_keys(fields))) > 0
    wrong = F.exists(
        F.map_entries(fields),
        lambda e: F.try_element_at(kinds, e["key"]).isNotNull()
        & ~_fits_kind(F.schema_of_variant(e["value"]), F.try_element_at(kinds, e["key"])),
    )
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(text.rlike(r"^\s*\z"), F.lit("empty"))
        .when(fields.isNotNull(), F.when(missing, F.lit("missing_field")).when(wrong, F.lit("wrong_type")))
        .when(valid_json(text), F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )


# A whole text that is one JSON number, and one without fraction and exponent.
_NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_INTEGER_TEXT = r"^-?(0|[1-9][0-9]*)\z"


def _as_number(value: Column, kind: Column) -> Column:
    """A JSON text as the number that it spells, if that fits a ride field of this kind; else the value as it is."""
    text = F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    number = F.try_parse_json(text)
    whole = F.schema_of_variant(number).isin(*_INTEGER_TYPES) & text.rlike(_INTEGER_TEXT)
    finite = text.rlike(_NUMBER_TEXT) & (F.abs(text.try_cast("double")) < F.lit(float("inf")))
    return F.when(((kind == "integer") & whole) | ((kind == "number") & finite), number).otherwise(value)


def with_repaired_payload(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add ``out``: a faulty ride payload as JSON text that is a usable ride, or null if it can't be repaired.

    Two faults of a JSON object are repaired.  A name that is no ride field,
    but a missing one when the case of A-Z is ignored, becomes that field,
    unless several names fit it.  A text in a number field becomes a number if
    all of it is a JSON number that fits the field.
    """
    text, ride_names = F.col(text_col), F.array(*[F.lit(n) for n, _ in RIDE_FIELDS])
    kinds = F.create_map(*[x for n, t in RIDE_FIELDS for x in (F.lit(n), F.lit(_kind(t)))])
    # The generators keep what they hold from being worked out again by each use below.
    parsed = df.select("*", F.explode_outer(F.array(json_fields(text))).alias("_fields"))
    missing = F.array_except(ride_names, F.map_keys("_fields"))
    spelt = F.filter(F.transform(F.map_keys("_fields"), _lower), lambda n: F.array_contains(missing, n))
    named = parsed.select("*", F.explode_outer(F.array(spelt)).alias("_spelt"))

    def repaired(entry: Column) -> Column:
        fits = F.size(F.filter("_spelt", lambda n: n == _lower(entry["key"]))) == 1
        name = F.when(fits, _lower(entry["key"])).otherwise(entry["key"])
        kind = F.coalesce(F.try_element_at(kinds, name), F.lit("other"))
        return F.struct(name.alias("key"), _as_number(entry["value"], kind).alias("value"))

    fields = F.map_from_entries(F.transform(F.map_entries("_fields"), repaired))
    written = named.select("*", F.explode_outer(F.array(F.to_json(fields, {"ignoreNullFields": "false"}))).alias("_json"))
    usable = F.col("_json").isNotNull() & quarantine_reason(F.col("_json").cast("binary")).isNull()
    return written.withColumn(out, F.when(usable, F.col("_json"))).drop("_fields", "_spelt", "_json")


def _lower(name: Column) -> Column:
    return F.translate(name, _UPPER, _LOWER)
