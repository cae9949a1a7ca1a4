"""DDL schema definitions for the landing tables."""

# Each large source table has a dedicated landing table. The first column is the key.
# The players schema omits the email and password hash so that no job can read them.
LARGE_TABLES = {
    "players": """id string, username string, nickname string, group_name string, xp int,
        created_on_utc timestamp""",
    "player_actions": """id string, session_id string, player_id string, action_type int,
        target_node_id string, status int, duration_seconds int, started_at timestamp,
        created_on_utc timestamp""",
    "exam_attempts": """id bigint, player_id string, exam_record_id bigint, course_category string,
        status string, answers string, grade int, correct_count int, total_questions int,
        started_at timestamp, finished_at timestamp""",
    "resource_transactions": """idempotency_key string, player_id string, operation string,
        result string, created_at timestamp""",
}

# Smaller source tables share `service_rows`, with one struct column each, keyed by `row_key`.
SERVICE_TABLES = {
    "trades": "from_player_id string, to_player_id string, created_on_utc timestamp",
    "trade_items": "trade_id string, side int, item_id string, quantity int",
    "game_sessions": """name string, zone_id string, status int, max_players int, cycle_number int,
        created_on_utc timestamp, started_at timestamp, finished_at timestamp""",
    "session_players": "session_id string, player_id string",
    "inventories": "resources string",
    "bases": "pet_mood string, created_at timestamp",
    "base_rooms": "player_id string, room_id string, barricade_level int",
    "facilities": "player_id string, facility_type string, level int",
    "decorations": "player_id string, item_id string, morale_bonus int",
    "craft_attempts": """player_id string, recipe_id string, status string, item_delivered string,
        created_at timestamp, completed_at timestamp""",
    "zombie_instances": "doc string",
    "player_changes": """op string, player_id string, changed_at timestamp, username string,
        nickname string, group_name string""",
}

# These tables are only meaningful together, as a single snapshot of all bases.
BASE_SNAPSHOT = ("bases", "base_rooms", "facilities", "decorations")

# Game definitions share `game_catalog`. Columns that do not apply to a kind are null.
_DEFINITION_COLUMNS = "id bigint, code string, name string"
CATALOG_KINDS = {
    "exam": "course_category string, passing_threshold int, questions string",
    "zone": "unlocked boolean",
    "room": "parent_id bigint, room_type string, resource_type string, connects_to string",
    "spawn_point": "parent_id bigint",
    "resource_type": "stackable boolean",
    "node": "resource_type string, quantity int",
    "recipe": """output_item string, unlock_type string, unlock_min_level int, unlock_ref string,
        ingredients string""",
    "zombie_type": "doc string",
}

# Source schemas of all extractable tables.
SOURCE_TABLES = {
    **LARGE_TABLES,
    **{name: f"row_key string, {columns}" for name, columns in SERVICE_TABLES.items()},
    **{
        kind: f"{_DEFINITION_COLUMNS}, {columns}"
        for kind, columns in CATALOG_KINDS.items()
    },
}

LANDING_TABLES = {
    **{
        name: f"{columns}, extracted_at timestamp"
        for name, columns in LARGE_TABLES.items()
    },
    "service_rows": "row_key string, source_table string, extracted_at timestamp, "
    + ", ".join(
        f"{name} struct<{columns}>" for name, columns in SERVICE_TABLES.items()
    ),
    "game_catalog": """id bigint, kind string, code string, name string, parent_id bigint,
        course_category string, passing_threshold int, questions string, unlocked boolean,
        room_type string, resource_type string, connects_to string, stackable boolean,
        quantity int, output_item string, unlock_type string, unlock_min_level int,
        unlock_ref string, ingredients string, doc string""",
    "ledger_commands": """seq bigint, ts timestamp, idempotency_key string, player_id string,
        operation string, reason string, costs string, node_id string, compensates string""",
    "topic_messages": """message_id string, topic string, publisher string,
        published_at timestamp, payload string""",
    "registry_events": """seq bigint, ts timestamp, service string, host string, port int,
        kind string, version string, topics string, status int, latency_ms int""",
    "log_lines": "seq bigint, ts timestamp, service string, container string, line string",
    "metric_samples": """instance string, job string, metric string, label_pairs string,
        ts timestamp, value double""",
    "metric_scrapes": "instance string, job string, scraped_at timestamp, body string",
}


def get_key_column(source_table: str) -> str:
    """Return the name of a source table's key column."""
    return SOURCE_TABLES[source_table].split()[0]
