"""Table operators: naming and typing rules, de-duplication, profiling, joins."""
