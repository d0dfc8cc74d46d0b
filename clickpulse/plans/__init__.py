"""End-to-end jobs: read a folder of tables, run an operator, return the result."""
