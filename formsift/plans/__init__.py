"""Named queries and whole jobs.

Each is a function of a session and its input ``data``, and returns a DataFrame. ``data`` is a folder of
Parquet tables, a dict of DataFrames, or ``FileInputs`` for raw CSV exports and workbooks. Those that
store something also take an ``output`` folder, and use a new scratch folder without one.

Where plain SQL can state a result, ``sql/<name>.sql`` does, and the tests hold the two together.
"""
