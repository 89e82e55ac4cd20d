"""Ingestion and validation of the scoring inputs: snapshots, sellers and contacts."""
