"""Data sources and sinks: extracts, landing folders and storage layers."""
