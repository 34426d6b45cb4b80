"""Incremental tables that apply each load exactly once instead of being fully rebuilt."""
