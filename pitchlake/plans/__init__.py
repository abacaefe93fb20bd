"""Batch jobs that build, repair and serve the bronze, silver and gold layers."""
