"""End-to-end batch jobs, from CSV extracts to saved tables and exports."""
