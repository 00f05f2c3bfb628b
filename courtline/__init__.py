"""courtline: Spark-native analytics for head-to-head game results and betting markets.

The package turns raw box-score and betting-line feeds into clean tables,
pre-game feature tables, model evaluations and bankroll backtests, all as
DataFrame -> DataFrame operators that Catalyst can optimise.

Layout:
    sources    declared schemas and readers for the feeds, CSV season files
    functions  Column expressions (odds, records, labels, dates)
    operators  generic DataFrame operators (dedup, pairing, history windows, profiling)
    plans      the jobs: ingest, features, audits, evaluation, backtests
    models     MLlib training and scoring
    streaming  Structured Streaming versions of the ingest and feature jobs
"""

__version__ = "0.1.0"
