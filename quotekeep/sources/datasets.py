"""Read the Parquet input datasets in a data folder with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from quotekeep.schema import QUOTE_SCHEMA, RAW_COLUMNS
from quotekeep.workspace import join_path

_QUOTE_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in QUOTE_SCHEMA
)
_FILE_DDL = "file_id bigint, file_path string, landed_at timestamp_ntz, body string"
_LABEL_DDL = (
    "label_id bigint, itmsnm string, mrktctg string, basdt date, is_anomaly boolean"
)

SCHEMAS = {
    "api_payloads": (
        "payload_id bigint, fetch_id bigint, request_date date, fetched_at timestamp_ntz,"
        " body string"
    ),
    "raw_files": _FILE_DDL,
    "raw_quotes": "run_id bigint, "
    + ", ".join(f"{column} string" for column in RAW_COLUMNS),
    "load_runs": (
        "run_id bigint, run_date date, attempt int, run_kind string, run_mode string,"
        " started_at timestamp_ntz"
    ),
    "staged_files": _FILE_DDL,
    "staged_quotes": f"batch_id bigint, {_QUOTE_DDL}",
    "quote_history": _QUOTE_DDL,
    "quote_labels": _LABEL_DDL,
    "staged_labels": _LABEL_DDL,
    "run_log": "log_year int, num_of_rows bigint",
    "schema_descriptors": "descriptor_name string, body string",
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,"
        " props string"
    ),
}


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        join_path(folder, f"{name}.parquet")
    )
