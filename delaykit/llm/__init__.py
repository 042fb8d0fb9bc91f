"""Operators that prepare text for training language models.

Each module holds one operator as a DataFrame function, and next to it the job
that applies it to the ``documents`` or ``conversations`` table of a folder.
Nothing outside this subpackage imports it.
"""
