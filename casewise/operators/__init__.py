"""DataFrame operators: feed handling, merge, staging, enrichment, marts,
reports, quality checks, constraints and reconciliation."""
