"""Jobs that prepare text corpora for language-model training.

Every module holds one operator: functions from DataFrames to DataFrames with their
parameters, and a job function taking a SparkSession and a folder of tables.
"""
