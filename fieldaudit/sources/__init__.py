"""Load exports and raw tables into the three prepared tables, and write tables and reports to storage."""
