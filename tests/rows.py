"""Small staging tables built by tests."""

from __future__ import annotations

import datetime as dt

from tillroll import schemas

LOAD = dt.datetime(2024, 8, 6, 9, 45, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2024, 8, 8, 8, 0, tzinfo=dt.timezone.utc)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


# The golden rows: each reaches one branch of the cleaning rules.
GOLDEN = [
    (1, 10, 1, 2, d("2023-01-01"), 200, "North"),
    (1, 10, 1, 2, d("2023-01-01"), 200, "North"),  # a repeat must not weigh on the mean
    (2, 11, 1, 1, d("2023-01-02"), 1000, "North"),  # unit price exactly at the limit
    (3, 12, 2, 5, d("2023-06-15"), 5005, "South"),  # outlier; 1362.5 rounds up
    (4, 13, 2, 4, d("2023-06-16"), None, "South"),  # imputed without quantity; 272.5 rounds up
    (5, 14, 1, 0, d("2024-02-29"), 5000, "East"),  # zero quantity must not raise
    (6, 15, 1, None, d("2024-07-31"), 7000, "East"),  # NULL quantity
    (7, None, 3, 2, None, 60, None),  # NULL region, customer and date
    (8, 17, None, 1, d("2024-01-01"), -40, "West"),  # negative inlier, NULL product
]

GOLDEN_CLEAN = {1: 200, 2: 1000, 3: 1363, 4: 273, 5: 5000, 6: 7000, 7: 60, 8: -40}

GOLDEN_SUMMARY = {
    (1, "North"): (2, 1200, 600.0),
    (1, "East"): (2, 12000, 6000.0),
    (2, "South"): (2, 1636, 818.0),
    (3, None): (1, 60, 60.0),
    (None, "West"): (1, -40, -40.0),
}


def staging_df(spark, rows, loaded_at=LOAD):
    """Seven-column rows (or eight with loaded_at) as a staging DataFrame."""
    full = [tuple(r) + (loaded_at,) if len(r) == 7 else tuple(r) for r in rows]
    return spark.createDataFrame(full, schemas.STAGING)


def sales_df(spark, rows):
    return spark.createDataFrame([tuple(r) for r in rows], schemas.SALES)
