"""Reports built on the trip fact table and the fare history."""
