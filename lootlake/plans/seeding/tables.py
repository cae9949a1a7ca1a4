"""Schemas and keys of the service tables populated by the seeding jobs."""

from lootlake.storage import Table

KNOWN_PLAYERS = Table(
    "known_players",
    "player_id string, first_seen_at timestamp, inserted_by int",
    key=["player_id"],
)
RECIPES = Table(
    "recipes",
    "recipe_id string, name string, output_item string, unlock_type string, "
    "unlock_min_level int, unlock_ref string, ingredients string",
    key=["recipe_id"],
)
CRAFT_ATTEMPTS = Table(
    "craft_attempts",
    "craft_id string, player_id string, recipe_id string, status string, item_delivered string, "
    "created_at timestamp, completed_at timestamp",
    key=["craft_id"],
)
RECIPE_UNLOCKS = Table(
    "player_recipe_unlocks",
    "player_id string, recipe_id string, unlocked_at timestamp, granted boolean",
    key=["player_id", "recipe_id"],
)

BASES = Table(
    "bases",
    "player_id string, pet_mood string, created_at timestamp",
    key=["player_id"],
)
BASE_ROOMS = Table(
    "base_rooms",
    "player_id string, room_id string, barricade_level int",
    key=["player_id", "room_id"],
)
FACILITIES = Table(
    "facilities",
    "player_id string, facility_type string, level int",
    key=["player_id", "facility_type"],
)

ATTEMPTS = Table(
    "attempts",
    "attempt_id string, player_id string, exam_id bigint, course_category string, "
    "encounter_id string, status string, grade int, correct_count int, total_questions int, "
    "answers array<struct<name: string, value: int>>, started_at timestamp, finished_at timestamp",
    key=["attempt_id"],
)
ACHIEVEMENTS = Table(
    "player_achievements",
    "player_id string, achievement string, earned_at timestamp",
    key=["player_id", "achievement"],
)
