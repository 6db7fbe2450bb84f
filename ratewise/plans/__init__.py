"""Named jobs and queries.

Every query function takes ``(spark, root)`` -- the folder holding the input
tables -- plus keyword parameters, and returns a lazy DataFrame.  Frame-level
building blocks (``*_frame`` or plain DataFrame arguments) let jobs chain
steps without re-reading inputs.
"""
