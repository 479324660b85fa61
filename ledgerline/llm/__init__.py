"""Operators for preparing language-model training text.

Each module holds one operator with a general interface (any id and text column) and the
job function of ``(spark, root)`` that applies it to a whole ``documents`` table. Python
that runs inside tasks travels by value, so executors need only numpy and pyarrow (and,
for the tokenizer jobs, the tokenizer library).
"""
