"""Preparation of text corpora for language-model training, as Spark jobs.

Operators take a DataFrame of documents (an id and a text column) and return a DataFrame;
each module also holds the job of ``(spark, data_dir)`` that applies it to a whole table.
"""
