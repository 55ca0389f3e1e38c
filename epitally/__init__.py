"""epitally: monthly episode reporting for program enrollment exports on Spark.

The library cleans an enrollment export (identifiers dropped, duplicates
removed), classifies households, chronic status and exit reasons by
configurable profiles, derives each client's history of first contact,
housing, inactivity and return, and produces monthly snapshots and figures
for one month or a range of months -- all as DataFrame transformations.
"""

__version__ = "0.1.0"
