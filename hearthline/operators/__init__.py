"""DataFrame transformations used by the data preparation stages."""
