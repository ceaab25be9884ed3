"""Reading, validating and writing the star and the raw order feed."""
