"""Data lateness, volume and gap metrics for monitoring, sizing and tuning the services."""
