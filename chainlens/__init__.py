"""chainlens: Ethereum block and transaction analytics on Spark.

Raw node dumps (Parquet) are loaded incrementally into three serving tables
(``blocks``, ``tx``, ``address_tx``) plus a checkpoint table, and every page of a
block browser is answered as a DataFrame job over those tables: lookups, bulk
search resolution, recent lists, address summaries, exact fee and value
arithmetic in wei, gas-price series and CET-localised reporting.

Subpackages:

* ``sources``   - reading raw dumps and the Parquet serving store.
* ``functions`` - column expressions (hex identifiers, wei amounts, CET time).
* ``operators`` - table-level building blocks (conform, enrich, ledger,
  serving rules, merges, audits).
* ``plans``     - the queries and load jobs built from them.
* ``streaming`` - Structured Streaming versions of the load and rollups.
"""

__all__ = ["schemas"]
