"""Click and conversion prediction on advertising logs, as Spark DataFrame jobs.

The package turns raw ad examples, ad reports and experiment configs into
encoded training data, fits a regularised logistic regression click model,
evaluates and scores with it.  Every step is a DataFrame plan that Spark can
partition across a cluster; see the README for the module map.
"""

__all__ = ["spec", "session"]
