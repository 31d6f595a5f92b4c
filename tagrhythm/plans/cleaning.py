"""Remove spikes and error codes from historical readings so they don't distort the models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagrhythm.operators.readings import latest_readings, usable_readings
from tagrhythm.operators.spikes import SPIKE_THRESHOLD_FACTOR, HALF_WINDOW, flag_spikes
from tagrhythm.sources.scratch import scratch_scope
from tagrhythm.sources.stores import Store


def despike(
    readings: DataFrame,
    store: Store,
    half_window: int = HALF_WINDOW,
    factor: float = SPIKE_THRESHOLD_FACTOR,
) -> None:
    """Store the latest finite value per tag and timestamp as clean, or quarantine it if it is a spike.

    ``readings`` must contain the full history of its tags, because their clean rows are overwritten. A previously
    quarantined reading that is now valid stays in the quarantine table with ``is_spike`` set to false.
    """
    with scratch_scope():
        flagged = flag_spikes(
            latest_readings(usable_readings(readings)), half_window, factor
        )
        clean = flagged.where("NOT is_spike")
        reclassified = clean.join(
            store.spikes.read().where("is_spike"), ["tag_id", "epoch_s"], "left_semi"
        )
        store.spikes.replace(flagged.where("is_spike").unionByName(reclassified))
        store.clean_readings.replace(clean)


def read_flagged_readings(store: Store) -> DataFrame:
    """Return the union of clean readings and quarantined spikes."""
    return store.clean_readings.read().unionByName(
        store.spikes.read().where("is_spike")
    )
