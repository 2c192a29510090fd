"""Batch jobs that update tables, topics or saved models. Each is safe to rerun."""
