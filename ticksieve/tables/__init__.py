"""Table read and write operations, and table definitions for the four layers."""
