"""Operators that prepare a text corpus for training language models.

They use the library's shared helpers, and nothing else in the library depends on them. Each selects only
the columns it needs, so extra input columns never collide with internal ones. Null text is treated as empty.
"""
