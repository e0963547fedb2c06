"""DataFrame-to-DataFrame operators that work on any table with the required columns."""
