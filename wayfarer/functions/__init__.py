"""Column expressions used across the analyses (all native Spark expressions)."""
