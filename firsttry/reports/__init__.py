"""Step log reports. Each takes DataFrames and returns one, with no input or output paths."""
