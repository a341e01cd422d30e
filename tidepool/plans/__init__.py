"""Ready-made jobs over the raw input tables, one function per job.

Each job takes ``(spark, folder)``, reads the tables it needs from ``folder``
and returns a DataFrame; none of them collects data to the driver.
"""
