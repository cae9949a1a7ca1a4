"""SQL fragment builders for the DuckDB reference queries used to test the Spark jobs."""

_KEYS = {"resource_transactions": "idempotency_key"}


def current(table: str) -> str:
    key = _KEYS.get(table, "id")
    return f"""(SELECT * FROM {table}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY extracted_at DESC) = 1)"""


def versions(source: str) -> str:
    return f"""(SELECT DISTINCT row_key, extracted_at, {source}.*
        FROM service_rows WHERE source_table = '{source}')"""


def service(source: str) -> str:
    return f"""(SELECT * FROM {versions(source)}
        QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY extracted_at DESC) = 1)"""


def catalog(kind: str) -> str:
    return f"(SELECT * FROM game_catalog WHERE kind = '{kind}')"


def instant(timestamp: str) -> str:
    return f"TIMESTAMPTZ '{timestamp}+00'"


def day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def date_key(timestamp: str) -> str:
    return f"strftime({day(timestamp)}, '%Y%m%d')::INTEGER"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def fits_int32(value: str) -> str:
    return f"coalesce({value} BETWEEN -2147483648 AND 2147483647, true)"


def level(xp: str) -> str:
    return f"greatest(1, floor(({xp}) / 200))"


def json_kind(expr: str) -> str:
    return f"json_type(TRY_CAST({expr} AS JSON))"


def json_field(expr: str, field: str) -> str:
    return f"json_extract(TRY_CAST({expr} AS JSON), '$.{field}')"


def _value(expr: str, field: str | None) -> str:
    return json_field(expr, field) if field else expr


def string(expr: str, field: str | None = None) -> str:
    value = _value(expr, field)
    return f"(CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END)"


def integer(expr: str, field: str | None = None) -> str:
    value = _value(expr, field)
    return f"""(CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST({value}::VARCHAR AS INTEGER) END)"""


def number(expr: str, field: str | None = None) -> str:
    value = _value(expr, field)
    return f"""(CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST({value}::VARCHAR AS DOUBLE) END)"""


def quantity(expr: str, field: str | None = None) -> str:
    return f"TRY_CAST(trunc({number(expr, field)}) AS INTEGER)"


def is_true(expr: str, field: str) -> str:
    return f"coalesce({json_field(expr, field)}::VARCHAR = 'true', false)"


def iso_instant(expr: str, field: str) -> str:
    value = string(expr, field)
    return rf"""(CASE WHEN regexp_full_match({value}, '\d{{4}}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
        THEN TRY_CAST({value} AS TIMESTAMPTZ) END)"""


def json_list(expr: str) -> str:
    return f"""(CASE WHEN {json_kind(expr)} = 'ARRAY'
        THEN json_extract(TRY_CAST({expr} AS JSON), '$[*]') END)"""


def json_entries(expr: str) -> str:
    """Return SQL that converts a JSON object to a list of (key, value) structs."""
    return f"""(CASE WHEN {json_kind(expr)} = 'OBJECT' THEN list_transform(
        list_zip(json_keys(TRY_CAST({expr} AS JSON)),
        json_extract(TRY_CAST({expr} AS JSON), '$.*')),
        lambda pair: {{'key': pair[1], 'value': pair[2]}}) END)"""


def inventory_quantities(inventories: str) -> str:
    return f"""(SELECT * FROM (
        SELECT row_key AS player_id, extracted_at, entry.key AS resource_type_id,
               {quantity("entry.value")} AS quantity
        FROM (SELECT *, unnest({json_entries("resources")}) AS entry FROM {inventories}))
        WHERE quantity IS NOT NULL)"""


def events(*names: str) -> str:
    topics = ", ".join(f"'{name}', '{name}Event'" for name in names)
    return f"(SELECT DISTINCT * FROM topic_messages WHERE topic IN ({topics}))"
