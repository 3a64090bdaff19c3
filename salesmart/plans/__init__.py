"""Warehouse storage, load pipelines and the runnable jobs."""
