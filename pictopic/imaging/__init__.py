"""Per-image helpers that run inside Spark tasks."""
