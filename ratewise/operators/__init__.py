"""Reusable DataFrame -> DataFrame operators keyed by series.

Ordered operators take the key columns and an explicit order column; they
never rely on row order and never collect data to the driver.
"""
