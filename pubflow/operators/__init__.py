"""Reusable relational building blocks: ranking, pair generation, graphs, keyed merges."""
