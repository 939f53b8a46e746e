"""Queries and jobs over the stored tables.

Each public function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``), builds its plan from the operators, and returns
a DataFrame.  Jobs that must leave files behind also take an output folder; when
called through the table-folder form they write under a fresh folder inside the
session's checkpoint folder.
"""
