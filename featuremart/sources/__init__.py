"""Reading raw extracts and reading/writing month-partitioned layer tables."""
