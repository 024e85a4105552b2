"""Table-level jobs: bronze, silver and gold layers, quality reports, analytics."""
