"""Reusable DataFrame operators: ordering and keys, data-quality rules, table
changes, interval pairs, connected components and approximate summaries."""
