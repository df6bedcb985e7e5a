"""Builders that transform downloaded source data into keyed annotation tables.

Each module defines DataFrame transformations, followed by the jobs that read the input tables,
apply those transformations and publish the result.
"""
