"""DataFrame transformations shared by the batch and streaming jobs.

Most reports start from one of two relations. ``events`` includes every prediction from every poll, as the two
marts do. ``visits`` keeps only the latest record for each stop visit, and so reflects what actually happened.
"""
