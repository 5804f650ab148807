"""Readers and writers for landing files, layouts, archives, fixed-width records, tables and reports."""
