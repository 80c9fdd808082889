"""DataFrame transformations, each processing all races in a single query plan.

Operators that read a landed table tolerate duplicate rows. Windows are partitioned by race and run
after laps and duplicates are reduced to one row per driver. Operations that span a series, a
season or an event go through :mod:`gridcast.operators.skew`.
"""
