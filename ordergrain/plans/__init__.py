"""Jobs built from the operators: silver, daily batch, ingest, reports, checks, history, models."""
