"""Jobs that prepare a text corpus for training language models.

Each module holds one operator with a general interface and a query that
applies it to the tables of a data folder: ``documents``, ``labels``,
``benchmark`` and ``embeddings``.  Nothing outside this package imports it.
"""
