"""Jobs and named queries over the input tables.

Each query function takes a session and the folder holding the input
tables and returns a DataFrame; jobs also take their output folders.
"""
