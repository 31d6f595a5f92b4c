"""Parse raw responses from the time-series service: JSON arrays of ``{"TagId", "Time", "Value"}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    when,
    xxhash64,
    zeroifnull,
)

from tagrhythm.functions.numeric import finite_or_null

DECODED_SCHEMA = "payload_id bigint, element_no int, tag_id bigint, epoch_s bigint, value double, fetched_s bigint"
QUARANTINE_SCHEMA = "payload_id bigint, status string, payload string, fetched_s bigint"

# Value is read as a string because the service sends both quoted and unquoted numbers.
_ELEMENTS_SCHEMA = "array<struct<TagId: bigint, Time: bigint, Value: string>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BLANK_PATTERN = r"\A[ \t\r\n]*+\z"
_JSON_NUMBER_PATTERN = (
    r"\A *+-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)? *+\z"
)


def _parse_finite_double(text: Column) -> Column:
    return when(
        text.rlike(_JSON_NUMBER_PATTERN), finite_or_null(text.try_cast("double"))
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload, adding its ``status`` and, if that is ``ok``, its ``elements``.

    The other statuses are ``missing`` (null or blank), ``empty`` (no elements) and ``malformed`` (anything
    other than a single complete array of objects that all have an integer ``TagId`` and ``Time``).
    """
    payload = col("payload")
    # Spark's parser ignores trailing content and accepts a single object as an array. To detect both, wrap the
    # payload in an outer array and require that it is immediately followed by a sentinel: its own hash.
    sentinel = xxhash64(payload)
    wrapped_json = concat(
        lit("["), payload, lit(',[{"Time":'), sentinel.cast("string"), lit("}]]")
    )
    parsed_df = payloads.withColumn(
        "parts",
        from_json(wrapped_json, f"array<{_ELEMENTS_SCHEMA}>", _STRICT_JSON_OPTIONS),
    )

    elements = get("parts", 0)
    is_well_formed = (array_size("parts") == 2) & (
        get(get("parts", 1), 0)["Time"] == sentinel
    )
    has_required_fields = forall(
        elements,
        lambda element: element["TagId"].isNotNull() & element["Time"].isNotNull(),
    )
    status = (
        when(payload.isNull() | payload.rlike(_BLANK_PATTERN), "missing")
        .when(
            is_well_formed & has_required_fields,
            when(array_size(elements) == 0, "empty").otherwise("ok"),
        )
        .otherwise("malformed")
    )
    validated_df = parsed_df.withColumn("status", status)
    return validated_df.withColumn(
        "elements", when(col("status") == "ok", elements)
    ).drop("parts")


def is_unreadable() -> Column:
    """Check whether a parsed payload is missing or malformed. An empty array is a valid response with no readings."""
    return col("status").isin("missing", "malformed")


def _explode_elements(parsed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    # An inner explode would make Spark add a filter that parses every payload a second time.
    elements = posexplode_outer("elements").alias("element_no", "e")
    return parsed_df.select(
        "payload_id", "fetched_s", *passthrough_columns, elements
    ).select(
        "payload_id",
        "element_no",
        col("e.TagId").alias("tag_id"),
        col("e.Time").alias("epoch_s"),
        _parse_finite_double(col("e.Value")).alias("value"),
        "fetched_s",
        *passthrough_columns,
    )


def decode_readings(parsed_df: DataFrame) -> DataFrame:
    """Return one ``DECODED_SCHEMA`` row per element. A ``Value`` that is not a finite number becomes null."""
    return _explode_elements(parsed_df).where(isnotnull("element_no"))


def decode_readings_with_status(parsed_df: DataFrame) -> DataFrame:
    """Return the ``decode_readings`` and ``get_unreadable_payloads`` rows in one pass, distinguished by ``status``."""
    exploded_df = _explode_elements(
        drop_redundant_payload_text(parsed_df), "payload", "status"
    )
    return exploded_df.where(isnotnull("element_no") | is_unreadable())


def get_unreadable_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return the missing and malformed payloads as ``QUARANTINE_SCHEMA`` rows."""
    return parsed_df.where(is_unreadable()).select(
        "payload_id", "status", "payload", "fetched_s"
    )


def drop_redundant_payload_text(parsed_df: DataFrame) -> DataFrame:
    """Null out raw text made redundant by ``elements``, before parsed payloads are persisted for two consumers."""
    return parsed_df.withColumn("payload", when(is_unreadable(), col("payload")))


def count_elements(parsed_df: DataFrame) -> DataFrame:
    """Return each payload's status and element counts: total, with a valid value, and unrequested."""

    def is_unrequested(element: Column) -> Column:
        time = element["Time"]
        return (
            (element["TagId"] != col("tag_id"))
            | (time < col("from_s"))
            | (time >= col("to_s"))
        )

    arrays = {
        "n_elements": col("elements"),
        "n_values": F.filter(
            "elements",
            lambda element: _parse_finite_double(element["Value"]).isNotNull(),
        ),
        "n_stray": F.filter("elements", is_unrequested),
    }
    counts = (
        zeroifnull(array_size(items)).cast("bigint").alias(name)
        for name, items in arrays.items()
    )
    return parsed_df.select("payload_id", "status", *counts)
