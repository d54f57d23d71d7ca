"""rosterflow: Spark jobs that turn recurring member-roster file drops into trusted tables.

Client systems deliver roster CSV files into a landing folder. The jobs here read them
(batch or Structured Streaming), normalize and validate every record, quarantine the rows
that fail with their reasons, upsert the rest into a current-state member table (SCD type 1),
keep a per-file audit ledger, and answer the reports and monitoring questions built on
those tables. Everything is expressed with DataFrame operations so Catalyst plans it and
the work scales out with the cluster.
"""

