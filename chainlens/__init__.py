"""Wallet analytics over on-chain tables, built on Spark DataFrames.

The package turns raw tables of a layer-2 chain (transactions, call traces,
token transfers, NFT marketplace trades, minute prices and token metadata)
into wallet reports and chain-wide statistics:

* ``sources``    table schemas, loading, and the ingest jobs that clean raw files
* ``functions``  column expressions: addresses, periods, fees, links
* ``operators``  reusable DataFrame operators: scoping, daily series, activity
                 events, trade sides, valuation, pair matching, graph grouping
* ``plans``      the reports and jobs built from those operators
* ``streaming``  incremental upkeep of the daily tables from arriving files

Every report is a lazy DataFrame built from Spark's built-in expressions, so
Catalyst can push filters into the Parquet scans and plan the shuffles.
"""

__version__ = "0.1.0"
