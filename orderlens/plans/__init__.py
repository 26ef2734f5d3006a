"""Dataflows built from the operators: staged loads, batch processing, the jobs."""
