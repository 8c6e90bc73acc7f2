"""Column → Column building blocks: cleaning, keys and ids, geometry, naming."""
