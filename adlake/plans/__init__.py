"""Query plans over the warehouse: reports, analytics, checks and loads."""
