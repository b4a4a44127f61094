"""Airfare collection, cleaning, modelling and analytics on Apache Spark.

A *fare* is a price observed on ``snapshot_date`` for a flight from ``origin`` to ``dest`` that departs on
``depart_date``. A *route* is an origin and a destination, an *itinerary* is a route and a departure
date, and a *feed* is a collector deployment with its own directories.
"""
