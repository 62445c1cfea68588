"""Operators that prepare text, chats, pages and embeddings for training language models.

Each module holds one operator with its general interface, and a job that applies it to
a whole table: a function of ``(spark, root)``, where ``root`` is the folder of tables.
"""
