"""Jobs: each reads the tables of a data folder, runs operators and writes its own outputs.

Every job takes ``(spark, data_dir)`` plus keyword settings and returns a DataFrame of its
result. Tables a job writes go to a fresh folder under the session's checkpoint root unless
a location is passed.
"""
