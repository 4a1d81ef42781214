"""Operators for preparing large text corpora for model training.

Each module holds one operator: DataFrame in, DataFrame out.  Nothing else in
the package imports this one, so it can be left out of a deployment.
"""
