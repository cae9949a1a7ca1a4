"""Service registry state derived from its event log: live instances, subscriptions and health."""
