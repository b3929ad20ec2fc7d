"""The analytic jobs, grouped by subject.

Each module exposes pure ``DataFrame -> DataFrame`` functions; ``jobs``
binds them to folders of raw tables.
"""
