"""Current-state sales: staging load batches merged by sale_id, later loads winning.

A batch is the set of staging rows sharing one ``loaded_at``. Merging keeps, per sale_id,
the rows of its latest ``loaded_at``; identical rows of one batch count once, and two
different rows for one sale_id in one batch are an error. Because the result depends only
on the latest rows, merging a batch twice changes nothing and merging all batches at once
equals merging them one by one in ``loaded_at`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.cleaning import ranked_loads

CURRENT_COLUMNS = schemas.SALE_COLUMNS + ["loaded_at"]


def merge_all(staging: DataFrame, within=()) -> DataFrame:
    """The current-state table from all of staging at once.

    Two different rows in one batch are an error even where a later batch replaces them.
    ``within`` names columns that depend on the sale_id alone; if staging is partitioned by
    them already, it isn't moved again.
    """
    fail = F.raise_error(
        F.concat(F.lit("two different rows for sale_id "), F.col("sale_id").cast("string"), F.lit(" in one batch"))
    )
    rows = ranked_loads(staging, [*within, "sale_id"])
    latest = rows.filter(F.when(F.col("_differ"), fail).otherwise(F.col("_rank") == 1))
    return latest.groupBy(*within, *schemas.SALE_COLUMNS).agg(F.max("loaded_at").alias("loaded_at")).select(*within, *CURRENT_COLUMNS)
