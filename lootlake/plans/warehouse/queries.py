"""Warehouse loads and reports over a directory of landing tables.

Loads write to the store at `store_dir`, or to a new one in scratch space, and return the table.
When given a `store_dir`, a report reads the loaded tables from it instead of recomputing them,
and fails if any of them has never been loaded.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lootlake.plans.warehouse import audits, reports, tables
from lootlake.plans.warehouse.dimensions import dim_date
from lootlake.plans.warehouse.loader import TableLoad, load_table, read_loaded
from lootlake.plans.warehouse.refresh import refresh_warehouse, summarize_run
from lootlake.plans.warehouse.runs import get_latest_runs, parse_runs_from_log
from lootlake.sources.landing import Landing
from lootlake.storage import Store


def _load(
    spark: SparkSession, data_dir: str, store_dir: str | None, load: TableLoad
) -> DataFrame:
    store = Store(spark, store_dir)
    load_table(store, load, Landing(spark, data_dir))
    return store.read(load.table).drop(*tables.AUDIT_COLUMNS)


def _read_warehouse_table(
    spark: SparkSession, data_dir: str, store_dir: str | None, load: TableLoad
) -> DataFrame:
    if store_dir is None:
        return load.rows(Landing(spark, data_dir))
    return read_loaded(Store(spark, store_dir), load.table)


def load_dim_player(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the player dimension, with levels and without private columns."""
    return _load(spark, data_dir, store_dir, tables.DIM_PLAYER)


def load_dim_exam(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the exam dimension, with each exam's question count."""
    return _load(spark, data_dir, store_dir, tables.DIM_EXAM)


def load_dim_room(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the room dimension, with each room's zone and number of spawn points."""
    return _load(spark, data_dir, store_dir, tables.DIM_ROOM)


def load_dim_resource_type(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the resource type dimension."""
    return _load(spark, data_dir, store_dir, tables.DIM_RESOURCE_TYPE)


def load_dim_recipe(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the recipe dimension, with the ingredients as a single string."""
    return _load(spark, data_dir, store_dir, tables.DIM_RECIPE)


def load_dim_zombie_type(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the zombie type dimension from its source documents."""
    return _load(spark, data_dir, store_dir, tables.DIM_ZOMBIE_TYPE)


def load_fact_trade(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load one fact row per trade, with the quantities offered and requested."""
    return _load(spark, data_dir, store_dir, tables.FACT_TRADE)


def load_fact_game_session(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load one fact row per game session, with roster size, status and duration."""
    return _load(spark, data_dir, store_dir, tables.FACT_GAME_SESSION)


def load_fact_player_action(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load one fact row per timed action, with type and status labels."""
    return _load(spark, data_dir, store_dir, tables.FACT_PLAYER_ACTION)


def load_fact_exam_attempt(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load one fact row per exam attempt, with its pass flag and duration."""
    return _load(spark, data_dir, store_dir, tables.FACT_EXAM_ATTEMPT)


def load_fact_resource_transaction(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load one fact row per ledger entry, with the amount gathered."""
    return _load(spark, data_dir, store_dir, tables.FACT_RESOURCE_TRANSACTION)


def load_fact_resource_balance(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load one balance per player, resource and snapshot date."""
    return _load(spark, data_dir, store_dir, tables.FACT_RESOURCE_BALANCE)


def load_fact_base_snapshot(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load room, facility and decoration totals per base and snapshot date."""
    return _load(spark, data_dir, store_dir, tables.FACT_BASE_SNAPSHOT)


def load_fact_craft(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load one fact row per crafting attempt, with its success flag and duration."""
    return _load(spark, data_dir, store_dir, tables.FACT_CRAFT)


def load_fact_zombie_instance(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load one fact row per spawned zombie, retained after the source record expires."""
    return _load(spark, data_dir, store_dir, tables.FACT_ZOMBIE_INSTANCE)


def load_custom_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load a table declared outside the star schema, with one row per exam answer."""
    return _load(spark, data_dir, store_dir, tables.FACT_EXAM_ANSWER)


def warehouse_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse from all eight sources and report each table's load status."""
    store = Store(spark, store_dir)
    return summarize_run(store, refresh_warehouse(store, Landing(spark, data_dir)))


def source_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and data freshness for each landing table."""
    return audits.profile_landing_tables(Landing(spark, data_dir))


def orphan_fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the players, sessions and exams referenced by facts but missing from the sources."""
    return audits.audit_foreign_keys(Landing(spark, data_dir))


def recent_etl_runs(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the latest ETL runs, parsed from the loader's log."""
    return get_latest_runs(
        parse_runs_from_log(Landing(spark, data_dir).rows("log_lines")), count
    )


def gathered_per_player_day(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report the resources gathered per day and username."""
    read_table = partial(_read_warehouse_table, spark, data_dir, store_dir)
    return reports.sum_gathered_by_day_and_username(
        read_table(tables.FACT_RESOURCE_TRANSACTION),
        dim_date(spark),
        read_table(tables.DIM_PLAYER),
    )


def exam_pass_rate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report attempts, pass percentage and mean grade per course category."""
    attempts = _read_warehouse_table(
        spark, data_dir, store_dir, tables.FACT_EXAM_ATTEMPT
    )
    return reports.compute_pass_rate_by_category(attempts)


def actions_by_weekday(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report action count and mean duration per weekday and action type."""
    actions = _read_warehouse_table(
        spark, data_dir, store_dir, tables.FACT_PLAYER_ACTION
    )
    return reports.summarize_actions_by_weekday(actions, dim_date(spark))


def player_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's total actions, passed exams, gathers, trades and crafts."""
    landing = Landing(spark, data_dir)
    return reports.compute_player_totals(
        tables.DIM_PLAYER.rows(landing),
        tables.FACT_PLAYER_ACTION.rows(landing),
        tables.FACT_EXAM_ATTEMPT.rows(landing),
        landing.current("resource_transactions"),
        landing.current("trades"),
        tables.FACT_CRAFT.rows(landing),
        action_time="created_on_utc",
    )


def zone_activity_daily(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count sessions, actions, players and zombie spawns per zone and day."""
    read_table = partial(_read_warehouse_table, spark, data_dir, store_dir)
    return reports.summarize_zone_activity(
        read_table(tables.FACT_GAME_SESSION),
        read_table(tables.FACT_PLAYER_ACTION),
        read_table(tables.FACT_ZOMBIE_INSTANCE),
        Landing(spark, data_dir)
        .rows("zone")
        .select("code", "name")
        .toDF("zone_id", "zone_title"),
    )


def first_session_and_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest session per session name, with its first action."""
    landing = Landing(spark, data_dir)
    sessions = landing.current("game_sessions")
    actions = landing.current("player_actions")
    return reports.get_first_sessions(sessions, actions)


def player_ranking_page(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    offset: int = 10,
    limit: int = 100,
) -> DataFrame:
    """Return one page of players ranked by experience."""
    return reports.get_ranking_page(
        _read_warehouse_table(spark, data_dir, store_dir, tables.DIM_PLAYER),
        offset,
        limit,
    )
