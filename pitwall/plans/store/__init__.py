"""Jobs that validate records and load them into an existing store."""
