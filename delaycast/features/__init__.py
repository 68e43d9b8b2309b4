"""Feature engineering for flights: derived columns, imputation, scaling, binning and sampling."""
