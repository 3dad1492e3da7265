"""Assemble the WARC records of each transaction into one nested row, even across archives."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.operators.joins import join_skewed
from queuelens.session import materialize

RESPONSE_TYPES = ("response", "revisit", "resource")
MESSAGE_COLUMNS = (
    "record_id",
    "record_type",
    "target_uri",
    "date",
    "start_line",
    "fields",
)


def assemble_captures(records: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Return one row per capture: `capture_id`, `response`, and `requests` and `metadata` arrays.

    A record belongs to a response if either references the other in `WARC-Concurrent-To`, or both
    reference the same third record, because crawlers link in different directions. The response
    includes `payload_bytes`, `payload_digest` (the SHA-1 of the payload as read) and, if
    `with_payloads` is set, the `payload`. A revisit takes these from the response it `refers_to`;
    they are null if that response is missing.

    A request or metadata record with no response becomes its own capture, with a null response.
    Arrays are sorted by record id, and records are deduplicated by id. Corrupt records, records
    with no id or of other types, and extra columns are ignored. Empty input gives empty output.
    """
    payload_cols = ["payload_bytes", "payload_digest", *["payload"] * with_payloads]
    is_supported_type = F.col("record_type").isin(
        *RESPONSE_TYPES, "request", "metadata"
    )
    links = F.array_union(F.array("record_id"), F.coalesce("concurrent_to", F.array()))
    # Materialize so the archives are decompressed once rather than for each side of the joins.
    valid_records = materialize(
        records.filter(is_supported_type & F.col("record_id").isNotNull())
        .withColumns(
            {
                "links": links,
                "payload_bytes": F.length("payload").cast("long"),
                "payload_digest": F.sha1("payload"),
            }
        )
        .select(*MESSAGE_COLUMNS, "refers_to", "links", *payload_cols)
    )
    is_response = F.col("record_type").isin(*RESPONSE_TYPES)
    responses = _resolve_revisits(
        valid_records.filter(is_response).drop("links"), payload_cols
    )
    nested_responses = responses.groupBy(F.col("record_id").alias("capture_id")).agg(
        F.first(F.struct(*MESSAGE_COLUMNS, "refers_to", *payload_cols)).alias(
            "response"
        )
    )
    related_records = _group_related_records(
        valid_records.filter(is_response), valid_records.filter(~is_response)
    )
    return nested_responses.join(related_records, "capture_id", "full").select(
        "capture_id",
        "response",
        _filter_by_record_type("request").alias("requests"),
        _filter_by_record_type("metadata").alias("metadata"),
    )


def _resolve_revisits(responses: DataFrame, payload_cols: Sequence[str]) -> DataFrame:
    is_revisit = F.col("record_type") == "revisit"
    full_responses = responses.filter(~is_revisit)
    originals = full_responses.select(
        F.col("record_id").alias("refers_to"), *payload_cols
    )
    revisits = join_skewed(
        responses.filter(is_revisit).drop(*payload_cols),
        originals.dropDuplicates(["refers_to"]),
        ["refers_to"],
        "left",
    )
    return full_responses.unionByName(revisits)


def _group_related_records(responses: DataFrame, non_responses: DataFrame) -> DataFrame:
    response_links = responses.select(
        F.explode("links").alias("link"), F.col("record_id").alias("capture_id")
    ).distinct()
    record_links = non_responses.select(F.explode("links").alias("link"), "record_id")
    record_to_capture = (
        join_skewed(record_links, response_links, ["link"])
        .select("record_id", "capture_id")
        .distinct()
    )
    messages = non_responses.groupBy("record_id").agg(
        F.first(F.struct(*MESSAGE_COLUMNS)).alias("message")
    )
    return (
        messages.join(record_to_capture, "record_id", "left")
        .groupBy(F.coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(F.collect_list("message").alias("companions"))
    )


def _filter_by_record_type(record_type: str) -> Column:
    matching = F.filter(
        F.coalesce("companions", F.array()), lambda r: r.record_type == record_type
    )
    return F.array_sort(
        matching, lambda a, b: F.when(a.record_id < b.record_id, -1).otherwise(1)
    )
