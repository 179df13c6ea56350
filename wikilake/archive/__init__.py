"""Merge, restore, look up, audit and repair archive rows."""
