"""Municipal finance and planning data jobs on Spark DataFrames."""
