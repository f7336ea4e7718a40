"""Reports across all sessions."""
