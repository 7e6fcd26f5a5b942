"""Reading tables, CSV files and landing exports; writing and copying files."""
