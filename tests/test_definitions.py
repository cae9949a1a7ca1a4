import json

from lootlake.plans.world.definitions import REJECTED_ZOMBIE_TYPES, VALID_ZOMBIE_TYPES
from lootlake.plans.world.queries import validate_zombie_types, zone_documents
from tests.rows import make_definition, make_message
from tests.support import at, collect_sorted_tuples


def test_zone_documents_include_rooms_and_first_unlock_time(spark, landing):
    zones = [make_definition("zone", 0, "wing"), make_definition("zone", 1, "yard")]
    rooms = [
        make_definition("room", 2, "lab", parent_id=0),
        make_definition("room", 3, "hall", parent_id=0),
    ]
    landing.add("game_catalog", *zones, *rooms, make_definition("room", 4, "nowhere"))
    unlocks = (
        make_message(str(second), second, "ZoneUnlocked", zoneId="wing")
        for second in (9, 5)
    )
    landing.add("topic_messages", *unlocks)
    assert collect_sorted_tuples(zone_documents(spark, landing.folder)) == [
        ("wing", "n", True, at(5), ["hall", "lab"]),
        ("yard", "n", False, None, []),
    ]


def test_zombie_types_are_validated_and_split_into_valid_and_rejected_tables(
    spark, landing, store
):
    valid_doc = {"name": "n", "category": "infected", "specialAbility": "s"}
    valid_doc |= {"baseHealth": 1, "attackStrength": 1, "moveSpeed": 0.5}
    curable = {
        "curable": True,
        "cureRequirement": {"resourceType": "chalk", "amount": 0.5},
    }
    cases = [
        ({}, "", ""),
        (curable, "", ""),
        (
            curable | {"cureRequirement": {"resourceType": "chalk"}},
            "bad_cure_requirement",
            "",
        ),
        ({"curable": True, "category": "cat"}, "bad_category,bad_cure_requirement", ""),
        ({"baseHealth": 1.5, "category": ""}, "missing_fields", "category,baseHealth"),
    ]
    documents = (json.dumps(valid_doc | overrides) for overrides, _, _ in cases)
    zombie_types = (
        make_definition("zombie_type", n, str(n), doc=doc)
        for n, doc in enumerate(documents)
    )
    landing.add("game_catalog", *zombie_types)
    assert collect_sorted_tuples(
        validate_zombie_types(spark, landing.folder, store.path)
    ) == [
        (str(n), not reasons, reasons, missing)
        for n, (_, reasons, missing) in enumerate(cases)
    ]
    assert [
        store.read(table).count()
        for table in (VALID_ZOMBIE_TYPES, REJECTED_ZOMBIE_TYPES)
    ] == [2, 3]
