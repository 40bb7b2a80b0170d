"""Operations for preparing language-model training data at corpus scale.

Each module holds one operation over a table of documents; ``queries`` applies
them to the ``documents`` table of a folder.  The operations take the names of
the columns they read, ignore every other column, and never modify their input.
"""
