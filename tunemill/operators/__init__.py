"""Reusable DataFrame transformations: joins, rankings, KPIs and profiling."""
