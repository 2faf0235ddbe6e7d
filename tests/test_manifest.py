"""Reading only new and overwritten object files."""

import datetime as dt
import os

from pricelake.sources import raw_files
from pricelake.sources.manifest import ObjectManifest

COLUMNS = "dt string, product_cls string, country string, category string, body string"


def _land(spark, root, *rows):
    raw_files.write_raw_objects(spark.createDataFrame([(d, "01", "1101", c, b) for d, c, b in rows], COLUMNS), root, "api-1")


def _changes(found):
    return sorted((r.dt, r.category, r.body, r.change) for r in found.objects().collect())


def test_only_changed_objects_are_read(spark, scratch_dir):
    manifest = ObjectManifest(spark, scratch_dir, "api-1", f"{scratch_dir}/manifest")
    assert _changes(manifest.compare()) == []
    _land(spark, scratch_dir, ("2025-01-02", "100", "a"), ("2025-01-02", "200", "b"), ("2025-01-03", "100", "c"))
    first = manifest.compare()
    assert [x[2:] for x in _changes(first)] == [("a", "new"), ("b", "new"), ("c", "new")]
    # A run that dies before it accepts the list reads the same objects again.
    assert len(_changes(manifest.compare())) == 3
    assert first.accept() == 1 and _changes(manifest.compare()) == []

    _land(spark, scratch_dir, ("2025-01-02", "200", "b"), ("2025-01-04", "100", "d"))
    later = manifest.compare()
    want = [("2025-01-02", "200", "b", "overwritten"), ("2025-01-04", "100", "d", "new")]
    assert _changes(later) == want
    # What lands after the listing waits for the next run, and isn't lost.
    _land(spark, scratch_dir, ("2025-01-05", "100", "e"))
    assert _changes(later) == want and later.accept() == 2
    assert _changes(manifest.compare()) == [("2025-01-05", "100", "e", "new")]


def test_files_of_other_times_are_not_opened(spark, scratch_dir):
    _land(spark, scratch_dir, ("2025-01-02", "100", "old"), ("2025-01-02", "200", "new"))
    folder = f"{scratch_dir}/raw/api-1/dt=2025-01-02/product_cls=01/country=1101/category=100"
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (1_600_000_000, 1_600_000_000))
    files = raw_files.read_object_files(spark, [f"{scratch_dir}/raw/api-1"], "api-1", (
        dt.datetime(2024, 1, 1), dt.datetime(2100, 1, 1)))
    assert [r.body for r in files.collect()] == ["new"]
    scan = files._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1


def test_removed_objects_are_named(spark, scratch_dir):
    manifest = ObjectManifest(spark, scratch_dir, "api-1", f"{scratch_dir}/manifest")
    _land(spark, scratch_dir, ("2025-01-02", "100", "a"), ("2025-01-02", "200", "b"))
    manifest.compare().accept()
    gone = f"{scratch_dir}/raw/api-1/dt=2025-01-02/product_cls=01/country=1101/category=100"
    for name in os.listdir(gone):
        os.unlink(os.path.join(gone, name))
    found = manifest.compare()
    assert [r.object_key for r in found.removed.collect()] == [
        "raw/api-1/dt=2025-01-02/product_cls=01/country=1101/category=100/data.json"]
    assert _changes(found) == []
