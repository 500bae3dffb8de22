"""loanlens: lending-portfolio analytics on Spark DataFrames.

The package turns raw servicing, origination, pricing and monitoring extracts
into curated tables, behavioural early-warning features, model scores,
ranking and calibration reports, forecast back-tests and drift monitors.
Every operator is a function from DataFrame to DataFrame, so the work stays
distributed and Catalyst plans it as one query.
"""

__version__ = "0.1.0"
