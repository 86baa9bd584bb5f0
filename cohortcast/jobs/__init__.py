"""Named jobs: each takes a SparkSession and the location of the tables and returns a DataFrame.

Parameters default to the values in ``cohortcast.jobs.defaults``; pass keywords to change them.
Jobs that write (exports, registry, audience table, ledger) write under ``output``, which
defaults to a new folder under the session's shared checkpoint folder.
"""
