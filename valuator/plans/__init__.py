"""Jobs: each function takes a session and the folder holding the tables, and returns a DataFrame.

The functions read only the tables they name, keep every row the job is about, and leave
execution to Spark; nothing is collected to the driver except model-sized values.
"""
