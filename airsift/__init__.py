"""airsift: air-quality analytics on Spark.

Readings of a monitoring network - one long table of site, parameter, time
and value - turned into rolling means, limit exceedances, descriptive and
calendar statistics, distribution summaries, wind roses, smoothed
pollutant-by-wind surfaces and report tables, each a DataFrame job that
covers every site (and, where asked, every parameter) at once.
"""

__version__ = "0.1.0"
