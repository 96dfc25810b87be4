"""DuckDB SQL fragments shared by the reference queries."""

from quotekeep.schema import FIGURES, QUOTE_COLUMNS, SOURCE_FIELDS

COLUMNS = ", ".join(QUOTE_COLUMNS)
FIGURE_LIST = ", ".join(FIGURES)
KEY = "basdt, itmsnm, mrktctg"
ITEM = "itmsnm, mrktctg"
ITEM_DATE_WINDOW = f"PARTITION BY {ITEM} ORDER BY basdt"
MONTH = "date_trunc('month', basdt)::DATE"
NEWEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST" for name in ("update_ts", *FIGURES, "modified")
)
PRICE_SUMS = ", ".join(
    f"sum({name})::BIGINT AS {name}" for name in ("clpr", "mkp", "hipr", "lopr")
)


def null_safe_equals(columns: str, left: str, right: str) -> str:
    """Build a null-safe equality join condition on ``columns``."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )


def parse_if_matches(expr: str, pattern: str, template: str) -> str:
    """Build SQL that applies ``template`` to the trimmed ``expr`` if it matches ``pattern``, else yields null."""
    trimmed = f"trim({expr}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {template.format(trimmed)} END"


def integer(expr: str) -> str:
    """Build SQL that parses an optionally signed integer as BIGINT, or null if invalid."""
    return parse_if_matches(expr, "[+-]?[0-9]+", "TRY_CAST({} AS BIGINT)")


def parse_decimal(expr: str) -> str:
    """Build SQL that parses a number with an optional sign and decimal point as DOUBLE, or null if invalid."""
    return parse_if_matches(
        expr, "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", "TRY_CAST({} AS DOUBLE)"
    )


def parse_compact_date(expr: str) -> str:
    """Build SQL that parses a yyyyMMdd string as DATE, or null if it is not a valid date."""
    return parse_if_matches(
        expr,
        "[0-9]{8}",
        "CASE WHEN {0} >= '0001' THEN try_strptime({0}, '%Y%m%d')::DATE END",
    )


def figure(name: str, expr: str) -> str:
    """Build SQL that parses ``expr`` as the type of the numeric column ``name``."""
    return parse_decimal(expr) if name == "fltrt" else integer(expr)


def typed(source: str, load_time: str, carried: str = "") -> str:
    """Build a query that casts raw records to the warehouse schema."""
    numeric_columns = ", ".join(f"{figure(name, name)} AS {name}" for name in FIGURES)
    return f"""
    SELECT {carried} nullif(itmsnm, '') AS itmsnm, nullif(mrktctg, '') AS mrktctg, {numeric_columns},
           {load_time} AS update_ts, NULL::TIMESTAMP AS modified, {parse_compact_date("basdt")} AS basdt
    FROM {source}"""


def winners(*queries: str) -> str:
    """Build a query that unions ``queries`` and deduplicates them, keeping the latest row per key."""
    return f"""
    SELECT {COLUMNS} FROM ({" UNION ALL ".join(f"({query})" for query in queries)})
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {NEWEST_FIRST}) = 1"""


def csv_rows(table: str, path_pattern: str) -> str:
    """Build a query parsing each matching CSV file into ``records``, a list of field lists. Assumes balanced quotes."""
    return f"""
    SELECT file_id, list_transform(
        list_filter(
            list_transform(
                regexp_extract_all(regexp_replace(body, '^\\x{{FEFF}}', ''), '("[^"]*"|[^\\n])+'),
                lambda line: regexp_replace(line, '\\r$', '')),
            lambda line: line <> ''),
        lambda line: list_transform(
            regexp_extract_all(',' || line, ',("[^"]*"|[^,])*'),
            lambda cell: CASE WHEN cell LIKE ',"%"' THEN replace(cell[3:-2], '""', '"') ELSE cell[2:] END)
    ) AS records
    FROM {table} WHERE regexp_full_match(file_path, '{path_pattern}')"""


HISTORY = f"SELECT {COLUMNS} FROM quote_history"
STAGED = f"SELECT {COLUMNS} FROM staged_quotes"
VERSIONS = f"{HISTORY} UNION ALL {STAGED}"
MERGED = winners(VERSIONS)

HAS_KEY = "itmsnm IS NOT NULL AND mrktctg IS NOT NULL AND basdt IS NOT NULL"
PRICED_QUOTES = f"SELECT * FROM quote_history WHERE {HAS_KEY} AND clpr > 0"
QUOTES_WITH_CHANGE_RATE = "SELECT * FROM quote_history WHERE mrktctg IS NOT NULL AND basdt IS NOT NULL AND isfinite(fltrt)"
CALENDAR = """
    SELECT basdt, row_number() OVER (ORDER BY basdt) AS day_no
    FROM (SELECT DISTINCT basdt FROM quote_history WHERE basdt IS NOT NULL)"""


def daily_returns(table: str = "quote_history") -> str:
    """Build a query that adds the daily return as ``r``, keeping only rows where it is defined."""
    return f"""
    SELECT *, vs / (clpr::HUGEINT - vs) AS r FROM {table} WHERE {HAS_KEY} AND clpr > 0 AND clpr > vs"""


PAYLOADS = """
    SELECT *, CASE json_type(item)
                  WHEN 'OBJECT' THEN [item]
                  WHEN 'ARRAY' THEN list_filter(json_extract(item, '$[*]'), lambda r: json_type(r) = 'OBJECT')
                  ELSE [] END AS records
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc,
                 json_extract(doc, '$.response.body.items.item') AS item
          FROM api_payloads)"""
PAYLOAD_RECORDS = f"""
    SELECT payload_id, request_date, fetched_at,
           {", ".join(f"json_extract_string(record, '$.{name}') AS {name.lower()}" for name in SOURCE_FIELDS)}
    FROM (SELECT payload_id, request_date, fetched_at, unnest(records) AS record FROM ({PAYLOADS}))"""
