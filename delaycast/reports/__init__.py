"""Reports on the flight history: punctuality, the route network and aircraft rotations."""
