"""Analyses and reports built from the operators.

Every plan takes the typed feed (see `trendlens.sources.type_snapshots`)
and returns a DataFrame; nothing collects to the driver.
"""
