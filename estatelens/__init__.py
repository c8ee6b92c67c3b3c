"""Cloud inventory, capacity, cost and query-usage analytics on Spark.

``functions`` holds column expressions, ``sources`` readers and writers of landed tables and
report files, ``operators`` DataFrame-to-DataFrame operators, ``plans`` jobs that read a folder
of landed tables and return a report, and ``streaming`` continuously maintained results.
"""
