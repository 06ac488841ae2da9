"""Jobs and queries composed from sources, functions, operators and sinks.

Each public function takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame, or runs a streaming
job and returns what it landed, read back.
"""
