"""The racing jobs: entity loads, derived tables, reports and analytics."""
