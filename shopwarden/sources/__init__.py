"""Table schemas, validated reads and idempotent writes."""
