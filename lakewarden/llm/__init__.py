"""Training-data operators: search, tokenizing, sharding, cleaning, mixing and near-duplicate removal.

Every operator is a function from DataFrame to DataFrame in a module of its
own; ``queries.py`` applies each to its table of a lake folder.
"""
