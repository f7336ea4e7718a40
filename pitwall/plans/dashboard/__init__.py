"""The tables and charts of the race dashboard."""
