"""paddock: a Spark-native batch analytics engine for motor-racing data.

Raw race data arrives in dated drops (CSV and JSON files, or tables holding
the same rows).  paddock shapes each drop into typed processed tables, keeps
them current with keyed upserts, derives denormalised race results, season
standings and all-time rankings, and answers questions about earlier versions
of a table.  Every step is a DataFrame transform that Spark plans and runs;
only readers, writers and the pipeline touch storage.
"""

__version__ = "0.1.0"
