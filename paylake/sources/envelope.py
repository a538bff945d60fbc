"""Unpacking of the raw customer JSON envelopes.

Each envelope carries ingest metadata and one customer record as JSON text.
Payloads are parsed into Spark's semi-structured ``variant`` type, and every
field is taken only when it has the expected JSON type: a missing key, a JSON
null or a value of another type (for example a time given as epoch seconds)
becomes NULL. Payloads that are NULL, empty, truncated or not a JSON object go
to a quarantine table with their raw id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_FIELDS = {
    "customer_id": "$.customer_id",
    "customer_type": "$.customer_type",
    "email": "$.email",
    "phone_number": "$.phone_number",
    "kyc_status": "$.kyc_status",
    "address_line1": "$.address.line1",
    "city": "$.address.city",
    "country": "$.address.country",
}
TIME_FIELDS = {"created_at": "$.created_at", "updated_at": "$.updated_at"}
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

UNPACKED_COLUMNS = ["_airbyte_raw_id", "_airbyte_extracted_at", "customer_id", "customer_type", "email",
                    "phone_number", "kyc_status", "address_line1", "city", "country", "risk_score", "created_at",
                    "updated_at"]


def _utc_time(text: Column) -> Column:
    """A full ISO date-time as an instant, read as UTC if it has no offset; NULL for any other text."""
    with_offset = text.rlike(f"{ISO_DATE_TIME}(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$")
    return F.try_to_timestamp(
        F.when(with_offset, text).when(text.rlike(f"{ISO_DATE_TIME}$"), F.concat(text, F.lit("Z"))))


def _typed(v: Column, path: str, json_types: list[str], target: str) -> Column:
    """The value at ``path`` cast to ``target`` when its JSON type is one of ``json_types``, else NULL."""
    node = F.variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(node).isin(json_types), F.variant_get(node, "$", target))


def readable_text(path: str) -> Column:
    """The text at ``path`` of a raw envelope's payload, NULL where the payload is not a JSON object."""
    data = F.col("_airbyte_data")
    return F.when(data.rlike(r"^\s*\{"), _typed(F.try_parse_json(data), path, ["STRING"], "string"))


def parse_payload(envelopes: DataFrame) -> DataFrame:
    """Envelopes with ``_payload`` (variant, NULL if unparsable) and ``_readable`` (a JSON object)."""
    data = F.col("_airbyte_data")
    parsed = envelopes.withColumn("_payload", F.try_parse_json(data))
    is_object = data.rlike(r"^\s*\{") & F.col("_payload").isNotNull()
    return parsed.withColumn("_readable", F.coalesce(is_object, F.lit(False)))


def unpack_all(envelopes: DataFrame) -> DataFrame:
    """Every distinct envelope once: typed fields, ``_readable``, and the raw text of unreadable ones only.

    Repeats of a delivery (same ``_airbyte_raw_id``) collapse to one row.
    Parsing happens once here; :func:`readable_customers` and
    :func:`quarantined` split the result.
    """
    distinct = envelopes.dropDuplicates(["_airbyte_raw_id"])
    parsed = parse_payload(distinct)
    v = F.col("_payload")
    readable = F.col("_readable")
    return parsed.select(
        "_airbyte_raw_id",
        "_airbyte_extracted_at",
        *[F.when(readable, _typed(v, path, ["STRING"], "string")).alias(name) for name, path in TEXT_FIELDS.items()],
        F.when(readable, _typed(v, "$.risk_profile.score", INTEGER_TYPES, "bigint")).alias("risk_score"),
        *[F.when(readable, _utc_time(_typed(v, path, ["STRING"], "string"))).alias(name)
          for name, path in TIME_FIELDS.items()],
        readable.alias("_readable"),
        F.when(~readable, F.col("_airbyte_data")).alias("_unreadable_data"),
    )


def readable_customers(unpacked: DataFrame) -> DataFrame:
    """Typed customer rows of the envelopes whose payload is a JSON object."""
    return unpacked.where(F.col("_readable")).select(*UNPACKED_COLUMNS)


def quarantined(unpacked: DataFrame) -> DataFrame:
    """Unreadable envelopes (NULL, empty, truncated or not an object) with their raw id."""
    return unpacked.where(~F.col("_readable")).select(
        "_airbyte_raw_id", "_airbyte_extracted_at", F.col("_unreadable_data").alias("_airbyte_data"))


def unpack_envelopes(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(customers, quarantine): typed customer rows, and unreadable payloads with their raw id."""
    unpacked = unpack_all(envelopes)
    return readable_customers(unpacked), quarantined(unpacked)


def _text(path: str, name: str) -> str:
    return f"CASE WHEN json_type(d, '{path}') = 'VARCHAR' THEN json_extract_string(d, '{path}') END AS {name}"


# Reference statement in DuckDB's dialect over the raw envelope table: the same
# unpacking written with DuckDB's JSON functions, used by the tests.
CUSTOMER_ENVELOPE_UNPACK_SQL = f"""
SELECT _airbyte_raw_id, _airbyte_extracted_at,
       {', '.join(_text(p, n) for n, p in TEXT_FIELDS.items())},
       CASE WHEN json_type(d, '$.risk_profile.score') IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(d, '$.risk_profile.score') AS BIGINT) END AS risk_score,
       {', '.join(
           f"CASE WHEN json_type(d, '{p}') = 'VARCHAR' THEN TRY_CAST(json_extract_string(d, '{p}') AS TIMESTAMPTZ)"
           f" END AS {n}" for n, p in TIME_FIELDS.items())}
FROM (SELECT DISTINCT ON (_airbyte_raw_id) _airbyte_raw_id, _airbyte_extracted_at, _airbyte_data AS d
      FROM raw_customer_envelopes)
WHERE json_valid(d) AND json_type(d) = 'OBJECT'
"""
