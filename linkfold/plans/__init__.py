"""Execution patterns shared by the operators: materialization, skew-safe joins and iteration."""
