"""Column expressions built from mappings of rules, labels and buckets."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise).cast("string"))


def first_failed_rule(rules: Mapping[str, str]) -> Column:
    """Return the name of the first SQL rule that is false or null, or null if all rules pass."""
    return first_matching_label(
        {name: expr(f"({rule}) IS NOT TRUE") for name, rule in rules.items()}
    )
