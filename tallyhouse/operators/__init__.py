"""Generic DataFrame transforms, independent of the business tables.

Each one stays correct and keeps partitions balanced under heavy key skew.
"""
