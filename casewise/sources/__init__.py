"""Readers and writers: project tables, captured envelopes, the run ledger,
the landing zone and JSON exports."""
