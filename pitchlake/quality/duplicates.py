"""Deduplication of the pitch table by game and pitch number."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from pitchlake.functions.columns import all_present
from pitchlake.operators.cleaning import scrub_nan
from pitchlake.operators.joins import join_summary, null_safe_anti_join
from pitchlake.operators.staging import materialize
from pitchlake.schemas import PITCH_KEY
from pitchlake.sources.tables import save_table


@dataclass(frozen=True)
class DeduplicationResult:
    """The result of :func:`deduplicate_pitches`.

    ``report`` has each key's row count (``copies``), distinct row count (``versions``) and status
    (``fate``). ``cleaned`` has one row per 'kept' key, with NaN replaced by null. ``set_aside``
    quarantines every row of the rejected keys, along with its status.
    """

    report: DataFrame
    cleaned: DataFrame
    set_aside: DataFrame

    def write(self, output_dir: str) -> None:
        """Write the new tables ``pitches.parquet`` and ``set_aside.parquet`` into the folder."""
        save_table(self.cleaned, output_dir, "pitches")
        save_table(self.set_aside, output_dir, "set_aside")


def deduplicate_pitches(pitches: DataFrame) -> DeduplicationResult:
    """Deduplicate pitches by key, quarantining rows with incomplete keys or conflicting values.

    A key's status is 'keyless' if it contains a null, 'conflict' if its rows differ, else 'kept'.
    Rows are compared on all columns, treating NaN as null. A first pass over the key columns finds
    the few duplicate or incomplete keys, so that only their rows are shuffled at full width.
    """
    has_complete_key = all_present(*PITCH_KEY)
    key_counts = pitches.groupBy(*PITCH_KEY).agg(count("*").alias("copies"))
    flagged_keys = materialize(
        key_counts.filter((col("copies") > 1) | ~has_complete_key).select(*PITCH_KEY)
    )
    flagged_rows = materialize(
        join_summary(pitches, flagged_keys, PITCH_KEY, "left_semi")
    )
    distinct_rows = scrub_nan(flagged_rows).distinct()
    status = (
        when(~has_complete_key, "keyless")
        .when(count("*") > 1, "conflict")
        .otherwise("kept")
    )
    key_statuses = materialize(
        distinct_rows.groupBy(*PITCH_KEY).agg(
            count("*").alias("versions"), status.alias("fate")
        )
    )
    rejected_keys = key_statuses.filter(col("fate") != "kept").drop("versions")
    unflagged_rows = scrub_nan(null_safe_anti_join(pitches, flagged_keys, PITCH_KEY))
    report = join_summary(key_counts, key_statuses, PITCH_KEY, "left")
    return DeduplicationResult(
        report=report.fillna({"versions": 1, "fate": "kept"}),
        cleaned=unflagged_rows.union(
            null_safe_anti_join(distinct_rows, rejected_keys, PITCH_KEY)
        ),
        set_aside=join_summary(flagged_rows, rejected_keys, PITCH_KEY),
    )
