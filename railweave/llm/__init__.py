"""Text corpus preprocessing for language models: filtering, cleaning, deduplication, search, tokenization and packing.

Each operator reads only the columns listed in its docstring, so extra input columns never collide with
its internal ones. ``queries`` applies the operators to a folder of tables. The timetable code does not
depend on this package.
"""
