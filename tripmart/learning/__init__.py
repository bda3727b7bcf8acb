"""Statistical models fitted to the trip fact. Most scan it repeatedly, so materialize it first."""
