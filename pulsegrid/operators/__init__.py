"""Reusable DataFrame transforms the named jobs are composed of."""
