"""Set-based warehouse operators: every one maps DataFrames to DataFrames."""
