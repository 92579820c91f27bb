"""Trading days inferred from daily order volume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile

# Mistyped years create outlier dates. A trading day needs at least this share of typical volume.
MIN_SHARE_OF_TYPICAL_DAY = 0.05


def get_trading_days(orders: DataFrame) -> DataFrame:
    """Return the distinct ``order_date`` values of staged orders, excluding low-volume outliers.

    Typical volume is the median daily count weighted by orders, so it is robust to outlier dates.
    """
    daily_counts = orders.groupBy("order_date").count()
    weighted_median = daily_counts.agg(percentile("count", 0.5, col("count"))).scalar()
    return daily_counts.filter(
        col("count") >= weighted_median * MIN_SHARE_OF_TYPICAL_DAY
    ).select("order_date")
