"""Table-writing steps: landing, bronze, silver, dimension and gold tables and views."""
