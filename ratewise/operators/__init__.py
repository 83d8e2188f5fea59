"""Reusable DataFrame operators: scaling, size-checked joins, blocked pair joins,
sequential indexing, top-k per group and sketches."""
