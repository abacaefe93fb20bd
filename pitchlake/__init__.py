"""Spark pipelines that load football fixtures from provider JSON into bronze, silver and gold."""
