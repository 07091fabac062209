"""Column expressions: UTF-8 and JSON handling, lax coercion, time buckets and formats."""
