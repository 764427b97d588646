"""Data sources and sinks. All readers use explicit schemas rather than schema inference."""
