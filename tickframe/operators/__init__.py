"""Table operators that take and return DataFrames or ordered series, independent of input paths."""
