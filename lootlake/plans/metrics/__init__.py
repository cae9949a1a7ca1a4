"""Metric sample storage and operations dashboard panels."""
