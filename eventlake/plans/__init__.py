"""Reports over bronze tables. Each function takes bronze DataFrames and returns
a report DataFrame; none of them reads files or collects rows."""
