"""Plans: the shop's jobs and reports, composed from operators and read from storage.

Every function here takes the Spark session and the folder holding the input tables,
plus the job's parameters, and returns a lazy DataFrame; nothing is collected.
"""
