"""End-to-end jobs that take paths or tables, compose operators, and write results and reports."""
