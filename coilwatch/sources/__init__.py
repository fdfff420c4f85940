"""Read input tables and parse raw files and requests into typed rows."""
