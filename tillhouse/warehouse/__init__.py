"""Build the star schema from raw data: staging, dimensions, facts and history."""
