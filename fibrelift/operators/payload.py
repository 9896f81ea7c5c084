"""JSON payloads and the outbox they are queued in.

A payload is built as a Spark struct and serialised with ``to_json`` keeping nulls, because the target
expects every field, null or not. An *outbox* row is what one POST will send: a stable ``payload_id``
(derived from endpoint and source key, so a rerun recognises what was already sent), the endpoint, the
source key, the key in the target's log and the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def json_body(struct: Column) -> Column:
    """The JSON text of a struct, null fields written out."""
    return F.to_json(struct, JSON_KEEP_NULLS)


def null(type_name: str = "string") -> Column:
    return F.lit(None).cast(type_name)


def empty_array(element_type: str = "string") -> Column:
    return F.array().cast(f"array<{element_type}>")


def payload_id(endpoint: Column, source_key: Column) -> Column:
    return F.sha2(F.concat_ws("\u001f", endpoint, source_key.cast("string")), 256)


def to_outbox(df: DataFrame, endpoint: Column, source_key: Column | str, body: Column | str = "body",
              request_key: Column | str | None = None) -> DataFrame:
    """Outbox rows (payload_id, endpoint, source_key, request_key, body) for a payload frame.

    ``request_key`` is the key under which the target's log lists the answer, by default the source key.
    """
    key = F.col(source_key) if isinstance(source_key, str) else source_key
    b = F.col(body) if isinstance(body, str) else body
    logged = key if request_key is None else F.col(request_key) if isinstance(request_key, str) else request_key
    return df.select(payload_id(endpoint, key).alias("payload_id"), endpoint.alias("endpoint"),
                     key.cast("string").alias("source_key"), logged.cast("string").alias("request_key"), b.alias("body"))
