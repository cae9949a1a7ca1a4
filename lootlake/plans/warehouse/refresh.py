"""Orchestrate a refresh of all warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from lootlake.functions.numbers import or_zero
from lootlake.operators.joins import join_child_aggregates, union_all
from lootlake.plans.warehouse.dimensions import dim_date
from lootlake.plans.warehouse.loader import TableLoad, load_table
from lootlake.plans.warehouse.runs import Run
from lootlake.plans.warehouse.tables import DIM_DATE, STAR_SCHEMA
from lootlake.session import summarize_error, create_literal_df, run_concurrently
from lootlake.sources.extract import Extract, Source, extract_tables
from lootlake.sources.landing import SOURCE_READ_ERRORS, Landing
from lootlake.storage import Store


def refresh_warehouse(
    store: Store,
    landing: Landing,
    loads: Sequence[TableLoad] = STAR_SCHEMA,
    all_or_nothing: bool = True,
    incremental: bool = False,
    workers: int = 8,
    sources: Sequence[Source] = (),
) -> Run:
    """Load all tables, up to `workers` concurrently, and record the run in `etl_runs`.

    Each table commits independently. Unavailable sources and failed loads are recorded, and their
    tables are left unchanged while the others load. Raises only if the warehouse itself cannot be
    written to. Without `all_or_nothing`, invalid rows are quarantined and valid rows are loaded.

    An `incremental` run reads only the files a table has not yet ingested, regardless of their age.
    If `sources` are given, they are extracted first, and tables with a failed input are skipped.
    """
    with store.transaction() as transaction:
        transaction.create(*(load.table for load in loads))
        transaction.insert_absent(DIM_DATE, dim_date(store.spark))
    run = Run.start(store)
    failed_extracts = [
        result
        for result in extract_tables(landing, sources, run.started_at)
        if result.error
    ]
    source_errors = _get_source_errors(landing, loads, failed_extracts)
    for source, error in source_errors.items():
        run.note_failure(error, source)

    def try_load_table(load: TableLoad) -> None:
        if error := next(
            (
                result.error
                for result in failed_extracts
                if result.table_name in load.inputs
            ),
            None,
        ):
            run.note_failure(error, load.source, load.table.name)
            return
        try:
            counts = load_table(store, load, landing, all_or_nothing, incremental)
        except Exception as error:
            run.note_failure(summarize_error(error), load.source, load.table.name)
        else:
            run.note_loaded(load.source, load.table.name, counts.loaded)

    runnable_loads = [load for load in loads if load.source not in source_errors]
    run_concurrently(store.spark, try_load_table, runnable_loads, workers)
    run.finish(store)
    return run


def _get_source_errors(
    landing: Landing, loads: Sequence[TableLoad], failed_extracts: Sequence[Extract]
) -> dict[str, str]:
    """Return the error for each source that is unreachable or has no readable landing table."""
    source_errors = {
        result.source: result.error for result in failed_extracts if result.node is None
    }
    for source in sorted(
        {load.source for load in loads} - {result.source for result in failed_extracts}
    ):
        for name in (
            name for load in loads if load.source == source for name in load.inputs
        ):
            try:
                landing.rows(name)
            except SOURCE_READ_ERRORS as error:
                source_errors[source] = summarize_error(error)
            else:
                source_errors.pop(source, None)
                break
    return source_errors


def summarize_run(
    store: Store, run: Run, loads: Sequence[TableLoad] = STAR_SCHEMA
) -> DataFrame:
    """Return each table's status and loaded row count for a run, plus its current row count."""
    records = [
        {
            "table_name": load.table.name,
            "source": load.source,
            "table_status": (
                "loaded" if load.table.name in run.rows_loaded else "skipped"
            ),
            "rows_loaded": run.rows_loaded.get(load.table.name),
        }
        for load in loads
    ]
    schema_ddl = (
        "table_name string, source string, table_status string, rows_loaded bigint"
    )
    status_df = create_literal_df(store.spark, records, StructType.fromDDL(schema_ddl))
    snapshot = store.snapshot()
    stored_df = union_all(
        snapshot.read(load.table).select(lit(load.table.name).alias("table_name"))
        for load in loads
    )
    return join_child_aggregates(
        status_df, stored_df, ["table_name"], rows_stored=count("*")
    ).withColumns(
        {"run_id": lit(run.run_id).cast("bigint"), "run_status": lit(run.status)}
    )


def audit_run(
    store: Store, run: Run, loads: Sequence[TableLoad] = STAR_SCHEMA
) -> DataFrame:
    """Return each table's load status and control totals for reconciling with another warehouse.

    `int_total` is the sum of all current values in the table's int columns.
    """
    snapshot = store.snapshot()
    unavailable_sources = {
        error["source"] for error in run.errors if error["table"] is None
    }

    def compute_control_totals(load: TableLoad) -> DataFrame:
        stored_df = snapshot.read(load.table)
        int_sums = (
            or_zero(F.sum(name)) for name, dtype in stored_df.dtypes if dtype == "int"
        )
        failure_status = (
            "source_unavailable" if load.source in unavailable_sources else "skipped"
        )
        status = "loaded" if load.table.name in run.rows_loaded else failure_status
        return stored_df.agg(
            lit(run.run_id).cast("bigint").alias("run_id"),
            lit(load.table.name).alias("table_name"),
            lit(load.source).alias("source"),
            lit(status).alias("table_status"),
            count("*").alias("rows_stored"),
            sum(int_sums, lit(0).cast("bigint")).alias("int_total"),
            lit(len(run.errors)).cast("bigint").alias("run_errors"),
            lit(run.status).alias("run_status"),
        )

    return union_all(map(compute_control_totals, loads))
