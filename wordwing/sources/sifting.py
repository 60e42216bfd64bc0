"""Split valid rows from rejected rows without parsing the input twice."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.plans.scratch import materialize


class ValidationResult(NamedTuple):
    """The valid records and the rejected rows of an input."""

    records: DataFrame
    rejects: DataFrame


def split_rejects(
    parsed_df: DataFrame,
    reject_struct: Column,
    keep_condition: Column,
    columns: Sequence[Column | str],
) -> ValidationResult:
    """Return ``columns`` of valid rows matching ``keep_condition``, and each non-null reject.

    Both come from one checkpoint, because parsing twice costs far more than storing the result.
    """
    is_rejected = F.col("_reject").isNotNull()
    flagged_df = parsed_df.withColumn("_reject", reject_struct).filter(
        is_rejected | keep_condition
    )
    checkpointed_df = materialize(flagged_df.select("_reject", *columns))
    rejects = checkpointed_df.filter(is_rejected).select("_reject.*").hint("rebalance")
    return ValidationResult(
        checkpointed_df.filter(~is_rejected).drop("_reject"), rejects
    )
