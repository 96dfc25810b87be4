"""Read and parse landed quote API responses: JSON documents with records at response.body.items.item.

Responses are parsed with an explicit schema. The API occasionally deviates from it (a single object
instead of an array, an empty string for ``items``). Only those responses are parsed a second time,
one nesting level at a time, keeping the parts that match the schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    from_json,
    inline,
    isnull,
    regexp_extract,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from quotekeep.functions.binding import let
from quotekeep.functions.clock import to_market_time
from quotekeep.functions.json_text import (
    parse_json_struct,
    parse_marked_object,
    quote_lossy_numbers,
    mark_string_values,
)
from quotekeep.functions.parsing import parse_compact_date, parse_integer
from quotekeep.schema import SOURCE_FIELDS
from quotekeep.sources.files import read_whole_files
from quotekeep.sources.spreading import repartition_if_small

RECORD_TYPE = "struct<" + ", ".join(f"{field}: string" for field in SOURCE_FIELDS) + ">"
RESPONSE_FIELDS = f"""
    response: struct<
        header: struct<resultCode: string>,
        body: struct<pageNo: variant, totalCount: variant, items: struct<item: array<{RECORD_TYPE}>>>
    >"""


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one response per file, extracting the request date (yyyyMMdd) from the folder or file name."""
    last_date_in_path = regexp_extract("file_path", r".*(?<!\d)(\d{8})(?!\d)", 1)
    return read_whole_files(spark, path).select(
        xxhash64("file_path").alias("payload_id"),
        "file_path",
        parse_compact_date(last_date_in_path).alias("request_date"),
        to_market_time(col("modified_at")).alias("fetched_at"),
        "body",
    )


def parse_payloads(payloads_df: DataFrame) -> DataFrame:
    """Replace ``body`` with ``records`` (never null), ``status``, ``result_code`` and pagination columns.

    The status is ``unreadable`` if the body is not exactly one JSON object, ``no_body`` for an error
    response, ``empty`` for a response with no records, and ``ok`` otherwise.
    """
    json_text = col("body")
    status = (
        when(isnull("answer"), "unreadable")
        .when(isnull("answer.response.body"), "no_body")
        .when(size("records") == 0, "empty")
        .otherwise("ok")
    )
    return (
        repartition_if_small(payloads_df, "payload_id")
        .withColumn("body", quote_lossy_numbers(json_text))
        .withColumn(
            "answer",
            coalesce(
                parse_json_struct(json_text, RESPONSE_FIELDS),
                _parse_response_leniently(json_text),
            ),
        )
        .withColumns(
            {
                "records": array_compact(
                    coalesce("answer.response.body.items.item", array())
                ),
                "result_code": col("answer.response.header.resultCode"),
                "page_no": parse_integer(to_json("answer.response.body.pageNo")),
                "total_count": parse_integer(
                    to_json("answer.response.body.totalCount")
                ),
            }
        )
        .withColumn("status", status)
        .drop("body", "answer")
    )


def explode_payload_records(
    parsed_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return one row per record, with its payload's ``passthrough_columns`` followed by the raw string columns."""
    raw_columns = (col(field).alias(field.lower()) for field in SOURCE_FIELDS)
    return parsed_df.select(*passthrough_columns, inline("records")).select(
        *passthrough_columns, *raw_columns
    )


def get_payloads_without_records(parsed_df: DataFrame) -> DataFrame:
    """Return the payloads that have no records, with ``status`` giving the reason."""
    return parsed_df.filter(col("status") != "ok").drop(
        "records", "page_no", "total_count"
    )


def _parse_response_leniently(json_text: Column) -> Column:
    """Parse ``RESPONSE_FIELDS`` from a JSON object of any shape. A single record is wrapped in an array."""

    def parse_records(item: Column) -> Column:
        raw_records = when(
            item.startswith("["), from_json(item, "array<string>")
        ).otherwise(array(item))
        return transform(
            raw_records,
            lambda record: parse_marked_object(record, RECORD_TYPE, unmark=True),
        )

    def parse_body(body_fields: Column) -> Column:
        pagination_fields = (
            try_parse_json(body_fields[name]).alias(name)
            for name in ("pageNo", "totalCount")
        )
        items = struct(
            let(
                parse_marked_object(body_fields["items"], "item string")["item"],
                parse_records,
            ).alias("item")
        )
        return when(
            body_fields.isNotNull(), struct(*pagination_fields, items.alias("items"))
        )

    def parse_response(response_fields: Column) -> Column:
        header = parse_marked_object(
            response_fields["header"], "resultCode string", unmark=True
        )
        body_fields = parse_marked_object(
            response_fields["body"], "pageNo string, totalCount string, items string"
        )
        return struct(
            header.alias("header"), let(body_fields, parse_body).alias("body")
        )

    def parse_document(document: Column) -> Column:
        response_fields = parse_marked_object(
            document["response"], "header string, body string"
        )
        return when(
            document.isNotNull(),
            struct(let(response_fields, parse_response).alias("response")),
        )

    return let(
        let(
            mark_string_values(json_text),
            lambda marked_json: parse_json_struct(marked_json, "response: string"),
        ),
        parse_document,
    )
