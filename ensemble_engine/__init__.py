"""Ensemble forecast summaries and append-once outlook archives, built on Spark DataFrames.

Subpackages:
- `sources`: reading the landed index feed, raw hourly station payloads and archives.
- `functions`: column expressions for linear and circular statistics, dayparts and dates.
- `operators`: run selection, member reductions, spreads, reshaping and audits.
- `plans`: the products and reports, each a DataFrame-to-DataFrame function.
- `streaming`: incremental archiving and landing as files arrive.
"""
