"""Scalar column expressions: time conversion, text cleanup, code decoding, CSV parsing.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none calls back into Python.
"""
