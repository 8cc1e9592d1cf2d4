"""Jobs over the warehouse and the runnable form of every query."""
