"""Table sources and sinks: raw landing-zone tables, the layered lake, CSV
exports and the synthetic table generators."""
