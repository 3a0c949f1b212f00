"""Sinks: per-code CSV exports, provider CSV, reference JSON lines, stores."""
