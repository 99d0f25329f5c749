"""Layer builders and analyses, each a function of DataFrames."""
