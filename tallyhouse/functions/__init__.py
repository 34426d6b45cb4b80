"""Column expressions shared by all operators: money, dates and text."""
