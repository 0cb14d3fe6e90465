"""Streaming jobs: the final result must equal the SQL over the whole feed, whatever
the micro-batch boundaries, and a stop and restart must neither lose nor repeat rows."""
import os
import shutil

import pyarrow.parquet as pq
import pytest

from agora.streaming import feed_streams as S
from conftest import assert_same_rows, oracle


def _split_feed(root, folder, parts):
    """Write the feed as ``parts`` files in received-time order, oldest first."""
    table = pq.read_table(os.path.join(root, "raw_events.parquet")).sort_by("received_time")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def split(tmp_path_factory):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    folder = str(tmp_path_factory.mktemp("feed") / "raw_events")
    _split_feed(root, folder, 5)
    return root, folder


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    staged = str(tmp_path / "staged")
    paths = _split_feed(root, staged, 4)
    live = str(tmp_path / "live")
    os.makedirs(live)
    for p in paths[:2]:
        shutil.copy2(p, live)
    S.daily_action_counts(spark, root, source=live, max_files=1)
    for p in paths[2:]:
        shutil.copy2(p, live)
    got = S.daily_action_counts(spark, root, source=live, max_files=1)
    assert_same_rows(got.toPandas(), oracle(root, S.DAILY_ACTION_COUNTS_SQL))


def test_merged_changes(spark, split, tmp_path, monkeypatch):
    """The result stays right when it is stored between runs, and later runs read no change before it."""
    monkeypatch.setattr(S, "MERGE_AFTER", 2)
    root, folder = split
    live, out = tmp_path / "live", str(tmp_path / "out")
    live.mkdir()
    for number, name in enumerate(sorted(os.listdir(folder))):
        shutil.copy2(os.path.join(folder, name), live)
        if number in (1, 2, 4):
            got = S.hourly_visitors(spark, root, out=out, source=str(live), max_files=1)
    assert_same_rows(got.toPandas(), oracle(root, S.HOURLY_VISITORS_SQL))
    assert len(os.listdir(f"{out}/merged")) > 1
    read = got.inputFiles()
    assert any("/merged/" in f for f in read) and not any("/changes/batch=0/" in f for f in read)


def test_late_rows_go_to_side_table(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = str(tmp_path / "out")
    S.daily_action_counts(spark, root, out=out)
    late = spark.read.parquet(f"{out}/late").select("event_seq").distinct().count()
    exp = oracle(root, "SELECT COUNT(DISTINCT event_seq) AS n FROM raw_events "
                       "WHERE received_time > event_time + INTERVAL 24 HOUR")["n"][0]
    assert late == exp
