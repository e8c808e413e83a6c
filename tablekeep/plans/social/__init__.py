"""Jobs that load, validate, update and analyze the social network tables."""
