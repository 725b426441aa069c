"""Jobs: each reads landed tables under a root folder, composes operators and returns a DataFrame.

Jobs that maintain a stored table write it under the session's warehouse (see
:func:`candlewick.session.warehouse`), in a namespace per landing root, and
return a scan of what was written.
"""
