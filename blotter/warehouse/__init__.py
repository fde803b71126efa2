"""Star schema table definitions, full build and incremental loads."""
