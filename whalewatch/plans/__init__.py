"""Multi-step jobs that read from a catalog and write tables, models and exports."""
