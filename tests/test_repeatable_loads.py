"""Tests that loads writing to a store are idempotent and atomic."""

import pytest

from lootlake.index import all_queries
from lootlake.plans.economy.commands import REJECTED_COMMANDS, VALID_COMMANDS
from lootlake.plans.logs.protocols import DEAD_LETTERS
from lootlake.plans.seeding import queries, tables
from lootlake.storage import MissingTableError, Store, Transaction
from tests.support import (
    assert_same_records,
    at,
    player,
    collect_records,
    collect_sorted_tuples,
)

QUERIES = all_queries()


def count_rows_by_table(store) -> dict[str, int]:
    snapshot = store.snapshot()
    return {table.name: snapshot.read(table).count() for table in snapshot.tables()}


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "name",
    """apply_player_changes backfill_exam_attempts claimable_rooms dashboard_refresh
    delivery_outcomes grant_recipe_unlocks ingest_metric_scrapes load_custom_table metric_retention
    provision_starter_bases register_known_players validate_ledger_commands""".split(),
)
def test_load_is_idempotent(spark, messy, tmp_path, name):
    store = Store(spark, str(tmp_path / name))
    QUERIES[name](spark, messy.folder, store.path)
    first_snapshot = store.snapshot()
    QUERIES[name](spark, messy.folder, store.path)
    for table in store.snapshot().tables():
        before, after = (
            collect_records(source.read(table).drop("loaded_at"))
            for source in (first_snapshot, store)
        )
        assert_same_records(after, before)
    assert not all(map(first_snapshot.is_empty, first_snapshot.tables()))


def test_only_new_bases_get_starter_defaults(spark, landing, store):
    landing.add(
        "players", player("idle", xp=0), player("new", xp=1), player("settled", xp=9000)
    )
    landing.add(
        "bases", {"row_key": "settled", "pet_mood": "sad", "extracted_at": at(0)}
    )
    queries.provision_starter_bases(spark, landing.folder, store.path)
    moods = collect_sorted_tuples(store.read(tables.BASES), "player_id", "pet_mood")
    assert moods == [("new", "content"), ("settled", "sad")]
    assert collect_sorted_tuples(store.read(tables.BASE_ROOMS)) == [("new", "home", 1)]


def test_interrupted_provisioning_commits_no_partial_rows(
    spark, landing, store, monkeypatch
):
    landing.add("players", player("new", xp=1))
    original_insert_absent = Transaction.insert_absent

    def interrupt_facilities_insert(transaction, table, df):
        if table is tables.FACILITIES and not df.isEmpty():
            raise KeyboardInterrupt
        return original_insert_absent(transaction, table, df)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Transaction, "insert_absent", interrupt_facilities_insert)
        queries.provision_starter_bases(spark, landing.folder, store.path)
    assert set(count_rows_by_table(store).values()) == {0}
    queries.provision_starter_bases(spark, landing.folder, store.path)
    assert set(count_rows_by_table(store).values()) == {1}


def test_seeding_fails_when_guard_table_is_missing(spark, messy, store):
    with pytest.raises(MissingTableError):
        queries.seed_recipes_if_empty(spark, messy.folder, store.path)
    assert count_rows_by_table(store) == {}


def test_backfill_requires_exams_and_grants_achievement(spark, landing, store):
    landing.add("players", player("veteran", xp=1500), player("novice", xp=1499))
    with pytest.raises(ValueError, match="no exams"):
        queries.backfill_exam_attempts(spark, landing.folder, store.path)
    exam = {
        "id": 4,
        "kind": "exam",
        "code": "e",
        "name": "E",
        "course_category": "acoustics",
    }
    landing.add("game_catalog", exam)
    inserted_df = queries.backfill_exam_attempts(spark, landing.folder, store.path)
    assert collect_sorted_tuples(
        inserted_df, "player_id", "encounter_id", "answers"
    ) == [("veteran", "seed_encounter_4", None)]
    achievements = collect_sorted_tuples(
        store.read(tables.ACHIEVEMENTS), "player_id", "achievement"
    )
    assert achievements == [("veteran", "allExamsPassed:acoustics")]


def test_rejected_commands_and_dead_letters_are_written_to_separate_tables(
    spark, messy, store
):
    validation_df = QUERIES["validate_ledger_commands"](spark, messy.folder, store.path)
    assert collect_sorted_tuples(
        store.read(VALID_COMMANDS), "seq"
    ) == collect_sorted_tuples(validation_df.filter("valid"), "seq")
    rejects = collect_sorted_tuples(store.read(REJECTED_COMMANDS), "seq", "reasons")
    assert rejects == collect_sorted_tuples(
        validation_df.filter("NOT valid"), "seq", "reasons"
    )

    outcomes_df = QUERIES["delivery_outcomes"](spark, messy.folder, store.path)
    dead_letters_df = outcomes_df.filter("dead_letter").drop("dead_letter")
    assert collect_sorted_tuples(
        store.read(DEAD_LETTERS), *dead_letters_df.columns
    ) == collect_sorted_tuples(dead_letters_df)


def test_retention_keeps_ingested_samples_until_they_expire(spark, landing, store):
    landing.add(
        "metric_scrapes", {"instance": "i", "job": "j", "scraped_at": at(0), "body": ""}
    )
    QUERIES["ingest_metric_scrapes"](spark, landing.folder, store.path)

    def apply_retention(second: int) -> list[tuple]:
        report_df = QUERIES["metric_retention"](
            spark, landing.folder, store.path, now=at(second)
        )
        return collect_sorted_tuples(
            report_df, "metric", "kept_samples", "expired_samples"
        )

    assert apply_retention(2 * 86400 - 1) == [("up", 1, 0)]
    assert apply_retention(2 * 86400) == [("up", 0, 1)]
    assert apply_retention(2 * 86400) == []


def test_dashboard_shows_ingested_samples(spark, landing, store):
    landing.add(
        "metric_scrapes", {"instance": "i", "job": "j", "scraped_at": at(0), "body": ""}
    )
    QUERIES["ingest_metric_scrapes"](spark, landing.folder, store.path)
    summary_df = QUERIES["dashboard_refresh"](
        spark, landing.folder, store.path, now=at(0)
    )
    assert ("availability_gauges", 1.0) in collect_sorted_tuples(
        summary_df, "panel", "value_sum"
    )
