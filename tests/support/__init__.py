"""Shared test utilities: input row builders and result comparison helpers."""
