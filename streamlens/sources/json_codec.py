"""JSON person payloads: encoding for publishing, decoding with validation.

Decoding follows the object mapper of the person producers: the payload must
begin, after optional white space, with one JSON object in standard syntax
(double quotes only) whose field names are among the five person fields with
exact case; text after the object is ignored. ``birthDate`` must be present
and hold a date in one of the forms of :mod:`streamlens.functions.birthdate`.
Other fields take a JSON string as is, or a number's text as it was sent (``1.10`` stays ``1.10``).

Everything runs as built-in expressions (``from_json``, ``json_object_keys``,
``try_parse_json``), so decoding stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions import format_instant_utc, parse_birth_date, utf8_text
from streamlens.schemas import PERSON_FIELDS

_CORRUPT = "_corrupt_record"
_RAW_SCHEMA = ", ".join(f"{f} STRING" for f in PERSON_FIELDS) + f", {_CORRUPT} STRING"
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
}

# Quarantine reasons, in the order they are tested.
JSON_REASONS = ["null_value", "malformed", "not_object", "unknown_field", "no_birth_date", "bad_birth_date"]


def person_json(
    first: Column | str = "firstName",
    last: Column | str = "lastName",
    birth: Column | str = "birthDate",
    city: Column | str = "city",
    ip: Column | str = "ipAddress",
) -> Column:
    """JSON text of a person: the five fields in order, no white space.

    Null fields are written as ``null``. Strings are escaped only where JSON
    requires it (quote, backslash, control characters); other characters,
    non-ASCII included, are written as themselves. ``birthDate`` is written
    ``yyyy-MM-dd'T'HH:mm:ss.SSS+00:00`` in UTC.
    """

    def c(x: Column | str) -> Column:
        return F.col(x) if isinstance(x, str) else x

    payload = F.struct(
        c(first).cast("string").alias("firstName"),
        c(last).cast("string").alias("lastName"),
        format_instant_utc(c(birth)).alias("birthDate"),
        c(city).cast("string").alias("city"),
        c(ip).cast("string").alias("ipAddress"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


def decode_person_json(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Decode JSON person payloads into typed columns plus ``valid`` and ``reason``.

    Adds ``firstName``, ``lastName``, ``birthDate`` (TIMESTAMP), ``city``,
    ``ipAddress`` (all null when the payload is invalid), ``valid`` and
    ``reason`` (null when valid, else the first of :data:`JSON_REASONS` that
    applies). ``keep`` lists input columns to carry along; by default all.
    """
    keep = list(df.columns) if keep is None else keep
    text = utf8_text(value)
    parsed = F.from_json(text, _RAW_SCHEMA, _PARSE_OPTIONS)
    birth_text = F.col("_p.birthDate")
    # Parse the birth date once; both the reason and the output use it.
    staged = df.select(*keep, F.col(value).alias("_v"), text.alias("_t"), parsed.alias("_p")).withColumn(
        "_birth", parse_birth_date(birth_text)
    )
    reason = (
        F.when(F.col("_v").isNull(), F.lit("null_value"))
        .when(F.col("_p").isNull(), F.lit("malformed"))
        .when(
            F.col(f"_p.{_CORRUPT}").isNotNull(),
            F.when(~F.startswith(F.ltrim("_t", F.lit(" \t\r\n")), F.lit("{")) & _well_formed("_t"), F.lit("not_object"))
            .otherwise(F.lit("malformed")),
        )
        .when(F.exists(F.json_object_keys("_t"), lambda k: ~k.isin(*PERSON_FIELDS)), F.lit("unknown_field"))
        .when(birth_text.isNull(), F.lit("no_birth_date"))
        .when(F.col("_birth").isNull(), F.lit("bad_birth_date"))
    )
    staged = staged.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    ok = F.col("valid")
    decoded = F.struct(
        F.when(ok, _sent_text("firstName")).alias("firstName"),
        F.when(ok, _sent_text("lastName")).alias("lastName"),
        F.when(ok, F.col("_birth")).alias("birthDate"),
        F.when(ok, _sent_text("city")).alias("city"),
        F.when(ok, _sent_text("ipAddress")).alias("ipAddress"),
        ok.alias("valid"),
        F.col("reason"),
    )
    # The decoded record leaves through a one-row generator. Filters that
    # callers put on its fields (such as ``valid``) then stay above it instead
    # of being pushed into the parser, which would parse every payload twice
    # and, below a repartition, on a single task.
    return staged.select(*keep, F.inline(F.array(decoded)))


def _sent_text(field: str) -> Column:
    """A field's text, and for a number the digits of the payload itself.

    The parser rewrites numbers (``1.10`` as ``1.1``, ``1e3`` as ``1000.0``). Only for fields that
    look like a number is the payload searched for the text after the field's name, and that text
    is taken if it is the same number.
    """
    parsed = F.col(f"_p.{field}")
    sent = F.regexp_extract("_t", rf'(?s)^.*(?<!\\)"{field}"\s*:\s*([^\s,}}]+)', 1)
    number = parsed.rlike(r'^(-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?|"-?Infinity")$')
    same = sent.try_cast("double") == F.btrim(parsed, F.lit('"')).try_cast("double")
    return F.when(number & same, sent).otherwise(parsed)


def _well_formed(text: str) -> Column:
    """True when ``text`` is one well-formed JSON value (any kind) and nothing else.

    The parser ignores text after a value, so the value is parsed inside an array and inside
    an object; no text after it fits both.
    """
    in_array = F.concat(F.lit("["), F.col(text), F.lit("]"))
    in_object = F.concat(F.lit('{"value":'), F.col(text), F.lit("}"))
    return F.try_parse_json(in_array).isNotNull() & F.try_parse_json(in_object).isNotNull()
