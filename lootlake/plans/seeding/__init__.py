"""Idempotent loads into service tables. Seed data never overwrites existing rows."""
