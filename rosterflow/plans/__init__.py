"""Composed jobs that read and write tables: loads, upserts, removals, layouts, ingests."""
