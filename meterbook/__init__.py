"""meterbook: Spark jobs for cloud usage and reseller billing data.

The library turns usage workbooks and reseller export archives of several
markets into virtual-machine instance reports, reconciliations and audits.
Every operator is a function from DataFrames to DataFrames, so one lazy plan
covers all markets at once; Catalyst and adaptive execution pick the physical
strategy.
"""

__version__ = "0.1.0"
