"""Jobs over a folder of tables: layer wiring, the sync job, the model build,
quality report, exports and the nightly refresh."""
