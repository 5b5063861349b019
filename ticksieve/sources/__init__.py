"""Data sources (landed files, captures and replays) and storage helpers."""
