"""revlake: SaaS revenue, retention and account-health analytics on Spark.

The library turns five raw SaaS tables (accounts, subscriptions, feature
usage, support tickets and churn events) plus an account change feed into
dimension and fact tables, data-quality reports, recurring-revenue,
retention, engagement and support KPIs, and churn-prediction models.

Every job is a function from DataFrames to a DataFrame, expressed with the
DataFrame API so that Catalyst plans it and the work runs on executors.
Job entry points that take a folder of raw tables live in
``revlake.plans.jobs``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
