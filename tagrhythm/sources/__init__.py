"""Data sources and sinks: input tables, databases, payloads and stored results."""
