"""tailwag: booking analytics for a pet-care services marketplace, on Spark.

Reports, time features, demand forecasting and surge pricing over tables of
bookings, reviews, owners, walkers, pets and the service catalog.  Every
operator is a DataFrame -> DataFrame function; the jobs in ``tailwag.plans``
compose them into runnable reports, training runs and scoring runs.
"""

__version__ = "0.1.0"
