"""Pure DataFrame-in, DataFrame-out transforms of the store data."""
