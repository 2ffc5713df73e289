"""Split each wide table into a star schema: dimensions and a fact table with non-null keys."""
