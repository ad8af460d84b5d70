"""Column -> Column building blocks: curves, label normalisation and dates."""
