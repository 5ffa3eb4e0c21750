"""Exact median clock offset per device, updated incrementally as samples are stored."""

import hashlib
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hopscope.operators.clock import SAMPLE_KEY, median_offsets
from hopscope.operators.skew import prepare_lookup
from hopscope.session import materialize
from hopscope.sources.files import Folder
from hopscope.sources.store import Batch, Store, Write
from hopscope.sources.tables import CLOCK_OFFSETS
from hopscope.sources.totals import RunningTotal

_OFFSET_COUNT_COLUMNS = {
    "device_id": "bigint",
    "offset_ns": "bigint",
    "copies": "bigint",
}


class RunningMedians:
    """Maintains sample counts per device and offset, from which the medians are computed.

    Each batch adds its own counts and subtracts those of the samples it supersedes, which avoids
    rereading older samples. The counts are versioned by a hash of the writes they cover. If another
    job has since changed the samples, no version matches and the counts are fully recomputed.
    """

    def __init__(self, store: Store):
        self._samples = store.table(CLOCK_OFFSETS)
        self._folder = Folder(store.spark, f"{store.root}/streams/offset_counts")
        self.refresh()

    def refresh(self, batch: Batch | None = None) -> None:
        """Update the counts to match the stored samples after ``batch`` has been appended."""
        writes = self._samples.writes()
        version = self._version(writes)
        previous_version = self._version(
            [write for write in writes if write.batch != batch]
        )
        if not self._folder.exists(version):
            if self._folder.exists(previous_version):
                series_id, revision = json.loads(
                    self._folder.read_text(previous_version)
                )
                revision = revision + 1
                delta = self._change_by(batch)
            else:
                series_id = uuid.uuid4().hex
                revision = 0
                delta = _weight_samples(self._samples.read(writes), 1)
            self._total(series_id).add(revision, delta)
            self._folder.publish(version, json.dumps([series_id, revision]).encode())
        series_id, revision = json.loads(self._folder.read_text(version))
        self._counts = self._total(series_id).after(revision)

    def of(self, pings: DataFrame) -> DataFrame:
        """Return ``median_offsets`` for the devices in ``pings`` as a lookup table."""
        devices = prepare_lookup(pings.select("device_id").distinct())
        counts = materialize(self._counts.join(devices, "device_id", "left_semi"))
        return prepare_lookup(median_offsets(counts, weight="copies"))

    def _version(self, writes: Sequence[Write]) -> str:
        names = [*(write.folder for write in writes), *self._samples.retirements()]
        digest = hashlib.sha256(json.dumps(sorted(names)).encode()).hexdigest()
        return f"versions/{digest[:2]}/{digest}.json"

    def _change_by(self, batch: Batch) -> DataFrame:
        """Return the count delta: matching samples weighted +1 with ``batch`` and -1 without it."""
        new_samples = self._samples.read_batch(batch)
        current = self._samples.read_matching(new_samples, *SAMPLE_KEY)
        previous = self._samples.read_matching(
            new_samples, *SAMPLE_KEY, unless=lambda other: other == batch
        )
        return _weight_samples(current, 1).unionByName(_weight_samples(previous, -1))

    def _total(self, series_id: str) -> RunningTotal:
        return RunningTotal(
            self._samples.spark,
            f"{self._folder.path}/{series_id}",
            _OFFSET_COUNT_COLUMNS,
            _add_up,
        )


def _weight_samples(samples: DataFrame, weight: int) -> DataFrame:
    return samples.filter("offset_ns is not null").withColumn(
        "copies", lit(weight).cast("bigint")
    )


def _add_up(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("device_id", "offset_ns").agg(expr("sum(copies) as copies"))
    return totals.filter("copies != 0")
