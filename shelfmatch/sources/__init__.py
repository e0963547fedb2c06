"""Data I/O: schema definitions, input tables, CSV files and versioned outputs."""
