"""History append, CSV export and raw archive."""

import os

import pytest
from creditlens.sources import tables as T


def test_failed_csv_leaves_table_unwritten(spark, scratch, sf001):
    from creditlens.operators import ingest as I
    blocker = os.path.join(scratch, "not_a_dir")
    with open(blocker, "w") as fh:
        fh.write("x")
    targets = I.IngestTargets(csv_path=os.path.join(blocker, "csv"), table_path=os.path.join(scratch, "hist"))
    with pytest.raises(Exception):
        I.run_ingest(T.usage_responses(spark, sf001), targets)
    assert not os.path.exists(targets.table_path)


def test_blank_targets_skip_sinks(spark, scratch, sf001):
    from creditlens.operators import ingest as I
    summary = I.run_ingest(T.usage_responses(spark, sf001), I.IngestTargets(csv_path="  ", table_path="", raw_path=None))
    assert summary.count() > 0
    assert os.listdir(scratch) == []
