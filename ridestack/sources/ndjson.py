"""Landed NDJSON lines: strict parsing, the one known repair, quarantine and typing.

A line is stripped of white space; a blank line yields nothing. The rest must be exactly one
strict JSON value (double quotes only, no comments, no NaN, no trailing characters). A line
that fails is retried once after replacing every ``]}}]}`` with ``]}]}``. Everything runs in
the JVM:

* Strictness: Spark's JSON reader accepts trailing characters after a complete value, so the
  line is wrapped as ``[<line>,0]`` and read as an array of strings with every lenient option
  switched off. The line is one complete value exactly when that array has two elements.
  (Reading straight into a typed record is not strict enough: a type mismatch makes the
  reader skip ahead and recover from some syntax errors.)
* The typed record is parsed afterwards, only for valid or repaired lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestack import config, schemas
from ridestack.functions import strip_whitespace, utc_text_to_timestamp

# Strict JSON: every lenient option of Spark's reader is switched off.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
}

VALID, REPAIRED, INVALID = "valid", "repaired", "invalid"

_PAIR = T.ArrayType(T.StringType())


def is_single_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one strict JSON value, False otherwise (never NULL)."""
    # A text that closes the list itself breaks the object, and the other way round.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), _PAIR, STRICT_JSON_OPTIONS)
    member = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":0}')), "end int", STRICT_JSON_OPTIONS)
    return F.coalesce((F.size(listed) == F.lit(2)) & (member["end"] == F.lit(0)), F.lit(False))


def parse_lines(lines: DataFrame, value_type: T.DataType | None = None) -> DataFrame:
    """Classify landed lines and, when ``value_type`` is given, parse the usable ones.

    Input columns: ``file``, ``line_number``, ``text`` plus any others, which are kept.
    Adds ``stripped`` (NULL for blank lines), ``status`` ('valid', 'repaired', 'invalid',
    NULL for blank lines) and, with ``value_type``, ``record`` (the value read with that
    type, after repair when repaired; NULL when invalid).
    """
    stripped = strip_whitespace("text")
    step = lines.withColumn("stripped", F.when(stripped != F.lit(""), stripped))
    step = step.withColumn("_ok1", F.col("stripped").isNotNull() & is_single_json_value(F.col("stripped")))
    repaired_text = F.replace(F.col("stripped"), F.lit(config.DAMAGED_STOPS_END), F.lit(config.REPAIRED_STOPS_END))
    step = step.withColumn("_fixed", F.when(~F.col("_ok1") & (repaired_text != F.col("stripped")), repaired_text))
    # The second check only runs for lines that failed and that the repair changes.
    step = step.withColumn("_ok2", F.col("_fixed").isNotNull() & is_single_json_value(F.col("_fixed")))
    status = (
        F.when(F.col("stripped").isNull(), F.lit(None).cast(T.StringType()))
        .when(F.col("_ok1"), F.lit(VALID))
        .when(F.col("_ok2"), F.lit(REPAIRED))
        .otherwise(F.lit(INVALID))
    )
    step = step.withColumn("status", status)
    if value_type is not None:
        usable = F.when(F.col("_ok1"), F.col("stripped")).when(F.col("_ok2"), F.col("_fixed"))
        step = step.withColumn("record", F.from_json(usable, value_type, STRICT_JSON_OPTIONS))
    return step.drop("_ok1", "_fixed", "_ok2")


def line_status(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: file, line_number, status."""
    return parse_lines(lines).filter(F.col("status").isNotNull()).select("file", "line_number", "status")


def quarantine_rejects(parsed: DataFrame, source: Sequence[str] = ("file",)) -> DataFrame:
    """Lines still invalid after repair, with the first characters of the stripped text.

    ``parsed`` is the output of :func:`parse_lines`; ``source`` names the landed file.
    """
    return parsed.filter(F.col("status") == F.lit(INVALID)).select(
        *source,
        "line_number",
        F.substring("stripped", 1, config.REJECT_TEXT_CHARS).alias("raw_text"),
    )


def status_counts(parsed: DataFrame, group: Sequence[str] = ("file",)) -> DataFrame:
    """Per landed file: valid (repaired included), repaired and invalid line counts.

    Files that hold only blank lines still get a row of zeros.
    """
    s = F.col("status")
    return parsed.groupBy(*group).agg(
        F.count_if(s.isin(VALID, REPAIRED)).alias("valid"),
        F.count_if(s == F.lit(REPAIRED)).alias("repaired"),
        F.count_if(s == F.lit(INVALID)).alias("invalid"),
    )


def ingest_audit(lines: DataFrame) -> DataFrame:
    return status_counts(parse_lines(lines))


# --------------------------------------------------------------------------- typing


def _empty_array_unless(c: Column, dtype: T.ArrayType) -> Column:
    return F.coalesce(c, F.array().cast(dtype))


def _to_decimal_price(text: Column) -> Column:
    return text.try_cast(schemas.PRICE_TYPE)


def conform_records(parsed: DataFrame, entity: str, source: Sequence[str] = ("file",)) -> DataFrame:
    """Typed raw records from lines parsed with the entity's line schema.

    Keeps the ``source`` columns and ``line_number`` first; values are kept as written.
    """
    r = F.col("record")

    def ts(name: str) -> Column:
        return utc_text_to_timestamp(r.getField(name)).alias(name)

    def s(name: str) -> Column:
        return r.getField(name).alias(name)

    head = [*[F.col(c) for c in source], F.col("line_number")]
    if entity == "trips":
        cols = [
            s("id"),
            ts("created_at"),
            ts("updated_at"),
            r.getField("user").alias("user_id"),
            s("reason"),
            ts("start_at"),
            s("driver"),
            s("car"),
            _empty_array_unless(r.getField("stops"), schemas.STOPS_TYPE).alias("stops"),
            _to_decimal_price(r.getField("price")).alias("price"),
        ]
    elif entity == "users":
        cols = [s("id"), s("name"), s("mobile_num"), s("email"), ts("created_at"), ts("updated_at"), s("locale")]
    elif entity == "drivers":
        cols = [s("id"), s("name"), ts("created_at"), ts("updated_at"), s("state")]
    elif entity == "cars":
        cols = [
            s("_id"),
            s("licensed"),
            s("disabled"),
            s("icon"),
            s("reg_plate"),
            ts("created_at"),
            ts("updated_at"),
            _empty_array_unless(r.getField("product_ids"), schemas.PRODUCT_IDS_TYPE).alias("product_ids"),
        ]
    else:
        raise ValueError(f"unknown entity {entity!r}")
    return parsed.filter(F.col("status").isin(VALID, REPAIRED)).select(*head, *cols)


def entity_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Lines of the landed files that belong to ``entity`` (by file-name suffix)."""
    return lines.filter(F.col("file").endswith(config.ENTITY_FILE_SUFFIX[entity]))


def conform_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Valid or repaired lines of the entity's landed files as typed raw records."""
    parsed = parse_lines(entity_lines(lines, entity), schemas.LINE_SCHEMAS[entity])
    return conform_records(parsed, entity)
