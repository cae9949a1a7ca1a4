"""Readers for service databases, document exports, metric scrapes and the landing tables."""
