"""Table definitions, transformations and jobs for the taxi-trip warehouse."""
