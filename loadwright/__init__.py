"""Warehouse loading and monitoring as Spark DataFrame jobs.

The package copies source tables through a staging layer into target tables
with audit columns and all-or-nothing replacement, reduces package run logs to
status and error reports, and turns catalog snapshots into table and column
inventories and load manifests.
"""

__version__ = "0.1.0"
