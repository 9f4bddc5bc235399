"""Readers and writers for logs, raw exports, panels, models and keyed tables."""
