"""Jobs that sync the store to the warehouse, and audit and repair the warehouse tables."""
