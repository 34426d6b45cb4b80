"""Data sources and sinks: feed definitions, export files, raw tables and the warehouse."""
