"""Reusable DataFrame operators, independent of any one report."""
