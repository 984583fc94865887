"""Readers and writers: project tables, the position topic (Kafka or landed files), CSV exports."""
