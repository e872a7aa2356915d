"""Data preparation for language model training: archives, filtering, deduplication, mixing and token files.

Nothing else in Tillwise imports this package. Its operators read only the columns listed in their docstrings, so extra
columns never cause name collisions. Operators that filter or repeat documents pass all columns through.
"""
