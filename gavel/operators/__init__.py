"""DataFrame operators of the auction marketplace, one module per domain.

Every operator is a function from DataFrames (and parameters) to a DataFrame.
Each module also offers ``*_job(spark, root, ...)`` entry points that read the
raw tables under ``root`` and run the operator with its default parameters.
"""
