"""Models trained on the fact tables.

Trips are aggregated into counts and sums in a single pass. Models are fitted on those aggregates,
so the cost per iteration does not grow with the number of trips.
"""
