"""Classification, regression, ranking and clustering metrics, returned as DataFrames."""
