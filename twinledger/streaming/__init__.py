"""Structured Streaming jobs that process the balance feeds as files arrive.

Each job maintains a table in its `output` folder and resumes from its checkpoint when restarted
with the same folder. Rows can arrive months late and must still be counted, so no watermarks are
used. Small state is kept in Spark's state store; ledger-sized state is kept in date-partitioned
tables, so each micro-batch reads only the affected partitions.
"""
