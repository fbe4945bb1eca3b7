"""File and database sinks with atomic overwrites and upserts."""
