"""Operators that prepare a text corpus for training a language model.

They build on the general helpers of joblake; nothing else in the library depends on them.
"""
