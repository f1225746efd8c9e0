"""Parse feed lines into flat event rows with a validation status. Malformed input never raises.

Every step is a projection, so it works on both batch and streaming input and preserves the
arrival time and arrival order columns.
"""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.binding import bind_once
from changeflow.functions.clock import parse_iso_time
from changeflow.functions.json_values import (
    is_key_definitely_absent,
    has_value,
    json_boolean,
    json_integer,
    json_kind,
    parse_json_value,
    with_parsed_object,
)
from changeflow.schemas import PASSTHROUGH_FIELDS, WIRE_FIELDS, to_ddl, require_columns
from changeflow.session import allow_duplicate_json_keys

DATA_PREFIX = "data: "

# Characters trimmed from both ends of a line: ASCII separators and Unicode whitespace.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


class Status(StrEnum):
    """Validation statuses for a delivery, in order of precedence."""

    INVALID_JSON = "invalid_json"
    BAD_ENVELOPE = "bad_envelope"
    MISSING_ID = "missing_id"
    BAD_TIMESTAMP = "bad_timestamp"
    BAD_LENGTH = "bad_length"
    BAD_VALUE = "bad_value"
    DUPLICATE = "duplicate"
    ACCEPTED = "accepted"


# Lines with these statuses are not events, so they are also excluded from the counters.
_NON_EVENT_STATUSES = (Status.INVALID_JSON, Status.BAD_ENVELOPE)

_BOOLEAN_FIELDS = ("bot", "minor", "patrolled")

# The wire schema, with VARIANT for the fields whose original JSON type is needed for validation.
_PAYLOAD_FIELDS = WIRE_FIELDS | dict.fromkeys(
    ("meta", "namespace", "length", *_BOOLEAN_FIELDS), "variant"
)


def _with_non_inlined_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column via a generator, so later filters cannot inline and recompute it."""
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def extract_sse_payloads(lines: DataFrame) -> DataFrame:
    """Keep the Server-Sent Events data lines and extract their `payload`."""
    line = F.col("line")
    # Trimming by a character set scans the whole line, and few lines need it.
    is_trimmed = line.startswith(DATA_PREFIX) & line.endswith("}")
    trimmed = F.when(is_trimmed, line).otherwise(F.btrim(line, F.lit(WHITE_SPACE)))
    data_lines = lines.filter(
        line.contains(DATA_PREFIX) & trimmed.startswith(DATA_PREFIX)
    )
    return data_lines.withColumn(
        "payload", F.substr(trimmed, F.lit(len(DATA_PREFIX) + 1))
    )


def _build_parsed_struct(
    fields: dict[str, Column], namespace: Column, json_error: Column
) -> Column:
    return F.struct(
        *(fields[name].alias(name) for name in WIRE_FIELDS),
        namespace.try_cast("string").alias("namespace_text"),
        json_error.cast("string").alias("json_fault"),
    )


def _parse_fast_path(event: Column, payload: Column) -> Column:
    """Return the payload as parsed with the wire schema, or null if its status is ambiguous.

    The schema cannot distinguish a null value from a missing key, which matters for `meta` and
    `length`.
    """
    length = event["length"]
    is_length_unambiguous = (
        F.when(length.isNull(), is_key_definitely_absent(payload, "length"))
        .when(length["old"].isNull(), is_key_definitely_absent(payload, "old"))
        .otherwise(True)
    )
    parsed = _build_parsed_struct(
        {name: event[name] for name in WIRE_FIELDS}, event["namespace"], F.lit(None)
    )
    return F.when(event["meta"].isNotNull() & is_length_unambiguous, parsed)


def _parse_page_sizes(length: Column) -> Column:
    """Parse a payload's `length`. If it is present but malformed, `new` is set to null."""
    raw_old = F.try_variant_get(length, "$.old", "variant")
    old = json_integer(raw_old, "decimal(38,0)")
    new = json_integer(F.try_variant_get(length, "$.new", "variant"), "decimal(38,0)")
    validated_new = F.when(raw_old.isNull() | old.isNotNull(), new)
    return F.when(
        length.isNotNull(), F.struct(old.alias("old"), validated_new.alias("new"))
    )


def _parse_slow_path(payload: Column) -> Column:
    """Parse an arbitrary payload, checking the JSON type of each field with a validation rule."""

    def parse_fields(event: Column) -> Column:
        raw_fields = {name: event[name] for name in WIRE_FIELDS}
        typed_fields = {"namespace": json_integer(raw_fields["namespace"], "int")}
        typed_fields |= {
            name: json_boolean(raw_fields[name]) for name in _BOOLEAN_FIELDS
        }
        nested_fields = {
            "meta": raw_fields["meta"].try_cast(WIRE_FIELDS["meta"]),
            "length": _parse_page_sizes(raw_fields["length"]),
        }
        json_error = F.when(
            event.isNull() & parse_json_value(payload).isNull(), Status.INVALID_JSON
        )
        json_error = json_error.when(raw_fields["meta"].isNull(), Status.BAD_ENVELOPE)
        for name, value in typed_fields.items():
            json_error = json_error.when(
                value.isNull() & has_value(raw_fields[name]), Status.BAD_VALUE
            )
        # VARIANT would normalize 1.0 to 1, so the event would be counted under namespace 1.
        raw_namespace = F.get_json_object(payload, "$.namespace")
        is_non_int_number = typed_fields["namespace"].isNull() & (
            json_kind(raw_fields["namespace"]) == "number"
        )
        namespace = F.when(is_non_int_number, raw_namespace).otherwise(
            raw_fields["namespace"].try_cast("string")
        )
        return _build_parsed_struct(
            raw_fields | typed_fields | nested_fields, namespace, json_error
        )

    return bind_once(
        parse_json_value(payload, f"struct<{to_ddl(_PAYLOAD_FIELDS)}>"), parse_fields
    )


def parse_events(payloads: DataFrame) -> DataFrame:
    """Replace `payload` with the wire schema fields, using null for missing or mistyped values.

    `json_fault` holds errors that can only be detected in the raw JSON. `namespace_text` is the
    raw namespace, which the counters use even if it is not an integer. Only the few payloads that
    do not match the schema fall back to the slow path.
    """
    allow_duplicate_json_keys(payloads.sparkSession)
    payload = F.col("payload")
    typed_df = with_parsed_object(payloads, "event", payload, to_ddl(WIRE_FIELDS))
    parsed = F.coalesce(
        _parse_fast_path(F.col("event"), payload), _parse_slow_path(payload)
    )
    passthrough_cols = payloads.drop("payload").columns
    return _with_non_inlined_column(typed_df, "parsed", parsed).select(
        *passthrough_cols, "parsed.*"
    )


def _get_json_error(deliveries: DataFrame) -> Column:
    """Return `json_fault`, or null for pre-decoded deliveries that lack the column."""
    return (
        F.col("json_fault")
        if "json_fault" in deliveries.columns
        else F.lit(None).cast("string")
    )


def validate_envelope(deliveries: DataFrame) -> DataFrame:
    """Keep deliveries with a valid event envelope. These are counted even if not storable."""
    typed_events = deliveries.filter(F.col("type").isNotNull())
    return typed_events.filter(
        ~_get_json_error(deliveries).eqNullSafe(Status.BAD_ENVELOPE)
    )


def length_delta(length: Column) -> Column:
    """Return the new page size minus the old (0 if missing), or null on 32-bit overflow."""
    return F.try_subtract(length["new"], F.coalesce(length["old"], F.lit(0))).try_cast(
        "int"
    )


def check_constraints(deliveries: DataFrame) -> DataFrame:
    """Flatten deliveries to the event table schema and add a validation `status`.

    A delivery that satisfies the table's constraints is `accepted`, even if its id is a duplicate.
    """
    require_columns(deliveries, *WIRE_FIELDS)
    json_error = _get_json_error(deliveries)
    delta = length_delta(F.col("length"))
    status = (
        F.when(json_error.isin(*_NON_EVENT_STATUSES), json_error)
        .when(F.col("type").isNull(), Status.BAD_ENVELOPE)
        .when(F.col("meta.id").isNull(), Status.MISSING_ID)
        .when(F.col("dt").isNull(), Status.BAD_TIMESTAMP)
        .when(F.col("length").isNotNull() & delta.isNull(), Status.BAD_LENGTH)
        .otherwise(F.coalesce(json_error, F.lit(Status.ACCEPTED)))
    )
    passthrough_cols = [
        name for name in deliveries.columns if name not in {*WIRE_FIELDS, "json_fault"}
    ]
    return _with_non_inlined_column(
        deliveries, "dt", parse_iso_time(F.col("meta.dt"))
    ).select(
        *passthrough_cols,
        "meta.id",
        "meta.domain",
        "dt",
        *PASSTHROUGH_FIELDS,
        delta.alias("length"),
        status.alias("status"),
    )


def is_accepted() -> Column:
    """Return a predicate that matches rows with status `accepted`."""
    return F.col("status") == Status.ACCEPTED


def accepted(checked: DataFrame) -> DataFrame:
    """Return the accepted deliveries without the `status` column."""
    return checked.filter(is_accepted()).drop("status")


def rejected(checked: DataFrame) -> DataFrame:
    """Return the rejected deliveries, with the reason in `status`."""
    return checked.filter(~is_accepted())


def countable(checked: DataFrame) -> DataFrame:
    """Return the checked deliveries that would pass `validate_envelope`."""
    return checked.filter(~F.col("status").isin(*_NON_EVENT_STATUSES))


def flatten_events(deliveries: DataFrame) -> DataFrame:
    """Return valid deliveries as flat event rows, without deduplicating."""
    return accepted(check_constraints(deliveries))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate feed lines, returning one flat row with a `status` per data line."""
    return check_constraints(parse_events(extract_sse_payloads(lines)))
