"""carelake: batch cleansing and reporting of hospital records on Apache Spark.

Raw extracts (patients, admissions, ICU stays, diagnoses, lab events and the
lab dictionary) are cleansed with reusable DataFrame operators into typed
Parquet tables, registered for SQL, profiled for data quality and summarised
in reports on length of stay, ICU revisits and mortality.
"""

__version__ = "0.1.0"
