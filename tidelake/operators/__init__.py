"""Queries over staged (or raw, then standardized) export tables.

Every function here is a pure ``DataFrame -> DataFrame`` transformation; the
jobs in :mod:`tidelake.plans` read the tables and call them.
"""
