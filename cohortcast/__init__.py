"""cohortcast: welcome-sequence audiences for new subscribers, built on Spark DataFrames.

From contact, subscriber, order-line, order and hard-bounce tables plus a table of segment
rules, the library works out who is due each step of a welcome e-mail sequence on a run date
(or a range of run dates), suppresses undeliverable addresses, turns recipients into tagged
endpoint records, writes them as quoted CSV files, keeps an endpoint registry, and produces
segment definitions, campaign schedules and a run ledger. Every step is a DataFrame
transformation, so Catalyst plans it and the work is spread over the cluster.
"""

__version__ = "0.1.0"
