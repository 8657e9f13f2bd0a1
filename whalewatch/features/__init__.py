"""Windowed aggregates of client activity, as of calendar dates or per-client cutoffs."""
