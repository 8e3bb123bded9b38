"""Row-level business rules, as native Spark column expressions."""
