"""The batch jobs, by subject.

A job takes a session and a source, which is a folder of tables or a ``LoanBook``, and returns a
DataFrame. Beside its code lies a plain SQL statement of the same result, for the tests.
"""
