"""Row-level column expressions used to build operators."""
