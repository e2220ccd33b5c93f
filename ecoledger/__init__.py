"""ecoledger: weather, climate and species-conservation analytics on Spark.

Landed forecast responses, scraped anomaly series and species assessments are
conformed to shared city and region keys, loaded incrementally into parquet
stores and queried with DataFrame plans that scale out with the data.
"""

__version__ = "0.1.0"
