"""Row-by-row reference implementations of the jobs in plain Python, sharing no code with the library.

Each takes ``Tables`` and returns the expected rows, as tuples, for the job of the same name.
"""
