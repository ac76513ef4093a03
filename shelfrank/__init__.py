"""shelfrank: batch product recommendation as Spark DataFrame jobs.

The package turns raw product reviews and ratings feeds into a rating matrix,
trains and evaluates a non-negative matrix-factorization model with Spark
MLlib, ranks each user's best unseen products, publishes the resulting
recommendation documents and answers lookup, listing and statistics queries
over them.  Every operator is a ``DataFrame -> DataFrame`` function so that
Catalyst plans the whole job; only scalars (counts, block sizes) ever come
back to the Spark driver.
"""

__version__ = "0.1.0"
