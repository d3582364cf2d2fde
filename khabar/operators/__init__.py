"""DataFrame -> DataFrame operators.

Row-wise operators work unchanged on batch and streaming DataFrames and
pass extra columns through.
"""
