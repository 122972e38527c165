"""Functions that build the DataFrames for data curation and analysis."""
