"""Row-level building blocks: column expressions and small executor-side helpers."""
