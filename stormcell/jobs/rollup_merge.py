"""Incrementally update the exact hourly rollup from topic messages, avoiding a full rebuild."""

from pyspark.sql import DataFrame, SparkSession

from stormcell.functions.times import utc_now
from stormcell.jobs.quarantine import extract_new_alarms
from stormcell.jobs.reporting import report, with_merge_outcome
from stormcell.operators.rollups import MUNICIPALITY_KEYS, event_hour, exact_rollup
from stormcell.scaling.joins import lookup_join
from stormcell.schemas import EVENTS_SPEC, ROLLUP_SPEC
from stormcell.sources.parquet_table import ParquetTable
from stormcell.storage import scratch_scope


class ExactRollup:
    """An hourly rollup with exact distinct station counts, stored alongside its source alarms.

    Distinct counts are not additive, so a merge recomputes the groups affected by new alarms. For unaffected days,
    it reads only the ids.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.events, self.figures = (
            ParquetTable(
                spark,
                f"{folder}/{spec.name}",
                spec.schema,
                spec.key,
                by_day=spec.time_column,
            )
            for spec in (EVENTS_SPEC, ROLLUP_SPEC)
        )
        self._rejects_folder = f"{folder}/rejected_messages"

    def start_from(self, events: DataFrame) -> None:
        """Overwrite the event table with the given alarms and rebuild the rollup from them."""
        self.events.replace(events)
        self.figures.replace(_compute_rollup(events))

    def merge(self, messages: DataFrame) -> DataFrame:
        """Merge messages with new ids and return the full rollup with each row's ``outcome``."""
        before = self.figures.read()
        self._store_new(messages)
        return with_merge_outcome(
            self.figures.read(), before, ROLLUP_SPEC.key, "total_alarmes"
        )

    @scratch_scope()
    def _store_new(self, messages: DataFrame) -> None:
        """Upsert the rollup before appending the new alarms, so that an interrupted merge is safe to rerun."""
        staged = self.events.stage(
            extract_new_alarms(messages, self.events.read(), self._rejects_folder)
        )
        # An affected group can only have existing alarms if its day is already stored.
        affected_groups = (
            self.events.on_stored_days(staged)
            .select(event_hour(), *MUNICIPALITY_KEYS)
            .distinct()
        )
        existing = lookup_join(
            self.events.read_days_of(staged).select("*", event_hour()),
            affected_groups,
            ROLLUP_SPEC.key,
            "left_semi",
        )
        group_count = self.figures.upsert(
            _compute_rollup(existing.drop("janela_inicio").unionByName(staged.rows))
        )
        alarm_count = self.events.append(staged)
        report(f"merged {alarm_count} alarms into {group_count} hourly groups")


def _compute_rollup(events: DataFrame) -> DataFrame:
    return exact_rollup(events.dropna(subset=MUNICIPALITY_KEYS)).withColumn(
        ROLLUP_SPEC.stamp, utc_now()
    )
