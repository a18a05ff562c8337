"""Models that predict first-attempt correctness, fitted with MLlib or with custom Spark jobs.

MLlib is used wherever it provides the model. Every ``fit_*`` function takes a ``TrainingSet`` and
a seed, and returns a ``Model``.
"""
