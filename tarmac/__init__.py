"""Spark reports over airport reference tables and thermostat wiring logs.

The package is organised by what each part does:

* ``tarmac.sources``   – reading and writing tables, CSV files and text lines.
* ``tarmac.functions`` – column expressions for keyed JSON log lines.
* ``tarmac.operators`` – reusable DataFrame operators (joins, counts, ranking,
  sketches, global row numbers).
* ``tarmac.plans``     – the reports and batch jobs built from those operators.
* ``tarmac.streaming`` – the wiring reports kept up to date over arriving files.

Every function takes DataFrames or paths and returns a lazy DataFrame unless it
is a sink or a job; nothing creates a session or sets a master.
"""
