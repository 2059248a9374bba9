"""Batch jobs that write tables or messages and are safe to rerun."""
