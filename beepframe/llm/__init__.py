"""Jobs that prepare text corpora for training language models.

Each module holds one operator with a general interface (DataFrames in,
DataFrames or files out) and the job ``(spark, root) -> DataFrame`` that runs
it over a whole table of a store. Nothing else in the library imports this
package.
"""
