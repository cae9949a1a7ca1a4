"""Track ETL runs in the `etl_runs` audit table and in structured logs."""

from __future__ import annotations

import json
import sys
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, struct, when

from lootlake.functions.json_text import INTEGER, JsonField
from lootlake.functions.numbers import or_zero
from lootlake.functions.times import utc_now
from lootlake.session import create_literal_df
from lootlake.sources.logs import parse_log_events
from lootlake.storage import Store, Table, Transaction

SERVICE = "etl-service"

# Log event names used by the loader.
RUN_STARTED = "etl_run_started"
RUN_FINISHED = "etl_run_finished"
RUN_FAILED = "etl_run_failed"
TABLE_LOADED = "table_loaded"
TABLE_SKIPPED = "table_skipped"
SOURCE_UNAVAILABLE = "source_unavailable"

ETL_RUNS = Table(
    "etl_runs",
    "run_id bigint, started_at timestamp, finished_at timestamp, status string, "
    "rows_loaded map<string, bigint>, "
    "errors array<struct<source: string, table: string, error: string>>",
    key=["run_id"],
)


def log_event(level: str, event: str, **details: object) -> None:
    """Write one JSON line to stderr for the container's log shipper to collect."""
    base_fields = {
        "ts": utc_now().isoformat(),
        "level": level,
        "service": SERVICE,
        "event": event,
    }
    sys.stderr.write(json.dumps(base_fields | details) + "\n")


@dataclass
class Run:
    """A row in `etl_runs`. An interrupted run keeps the status 'running' indefinitely."""

    run_id: int
    started_at: datetime
    finished_at: datetime | None = None
    status: str = "running"
    rows_loaded: dict[str, int] = field(default_factory=dict)
    errors: list[dict] = field(default_factory=list)

    @classmethod
    def start(cls, store: Store) -> Run:
        with store.transaction() as transaction:
            transaction.create(ETL_RUNS)
            last_run_id = (
                transaction.read(ETL_RUNS).agg(or_zero(F.max("run_id"))).first()[0]
            )
            run = cls(last_run_id + 1, utc_now())
            run._save(transaction)
        log_event("info", RUN_STARTED, run_id=run.run_id)
        return run

    def note_loaded(self, source: str, table: str, row_count: int) -> None:
        self.rows_loaded[table] = row_count
        log_event(
            "info",
            TABLE_LOADED,
            run_id=self.run_id,
            source=source,
            table=table,
            rows=row_count,
        )

    def note_failure(self, error: str, source: str, table: str | None = None) -> None:
        """Record a skipped table, or an unavailable source if `table` is omitted."""
        failure = {"source": source, "table": table, "error": error}
        self.errors.append(failure)
        event = TABLE_SKIPPED if table else SOURCE_UNAVAILABLE
        log_event("warning", event, run_id=self.run_id, **failure)

    def finish(self, store: Store) -> None:
        self.finished_at, self.status = utc_now(), "partial" if self.errors else "ok"
        with store.transaction() as transaction:
            self._save(transaction)
        log_event("info", RUN_FINISHED, run_id=self.run_id, status=self.status)

    def _save(self, transaction: Transaction) -> None:
        run_df = create_literal_df(transaction.spark, [asdict(self)], ETL_RUNS.schema)
        transaction.upsert(ETL_RUNS, run_df)


def get_latest_runs(runs: DataFrame, count: int = 3) -> DataFrame:
    """Return the latest runs from `etl_runs` or the output of `parse_runs_from_log`."""
    return runs.orderBy(desc("run_id")).limit(count)


def parse_runs_from_log(log_lines: DataFrame) -> DataFrame:
    """Rebuild each run's status and totals from the loader's log lines."""
    failure_events = [SOURCE_UNAVAILABLE, TABLE_SKIPPED]
    events = parse_log_events(
        log_lines.filter(col("service") == SERVICE),
        [RUN_STARTED, RUN_FINISHED, TABLE_LOADED, *failure_events],
        required={"run_id": JsonField("run_id", INTEGER)},
        optional={"rows": JsonField("rows", INTEGER), "status": JsonField("status")},
    ).distinct()
    event = col("event")
    runs = events.groupBy("run_id").agg(
        F.min(when(event == RUN_STARTED, col("ts"))).alias("started_at"),
        F.max(when(event == RUN_FINISHED, struct("ts", "seq", "status"))).alias(
            "finish"
        ),
        count_if(event == TABLE_LOADED).alias("tables_loaded"),
        or_zero(F.sum(when(event == TABLE_LOADED, col("rows")))).alias("rows_loaded"),
        count_if(event.isin(failure_events)).alias("errors"),
    )
    status = when(col("finish").isNull(), "running").otherwise(col("finish.status"))
    return runs.filter(col("started_at").isNotNull()).select(
        col("run_id").cast("bigint"),
        "started_at",
        col("finish.ts").alias("finished_at"),
        status.alias("status"),
        "tables_loaded",
        "rows_loaded",
        "errors",
    )
