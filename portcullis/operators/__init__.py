"""DataFrame-to-DataFrame operators. They change no stored table.

Some run a job when called, to check a size or to put a result they use twice in scratch space.
"""
