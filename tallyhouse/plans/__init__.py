"""Pipelines composed from the operators: the lineage from raw tables to marts, and the layered refresh job."""
