"""Deliveries merged into the stored ZIP report in any order give the report over everything, and only read what they
change."""

from __future__ import annotations

import glob
import random
import shutil
import tempfile

from medianfold.plans import reports as R
from medianfold.plans.zip_store import merge_into_zip_store, read_zip_store
from tests.records import feed


def _feed(spark):
    """A made-up feed of 240 rows in four deliveries that interleave."""
    rng = random.Random(3)
    text = "\n".join(f"C{rng.randrange(3)}|1000{rng.choice('0001')}|01012017|{rng.choice([5, -2, rng.randrange(900)])}|"
                     for _ in range(240))
    owner = [rng.choice([0, 0, 0, 2, 3]) if i > 130 else rng.choice([0, 0, 1]) for i in range(241)]
    return feed(spark, text, batch_of=lambda i: owner[i])


def test_any_order_of_deliveries(spark):
    whole = _feed(spark).persist()
    store = tempfile.mkdtemp(prefix="zip-store-", dir="/tmp") + "/store"
    so_far = whole.limit(0)
    for load, batch in enumerate([0, 3, 1, 2, 9]):
        delivery = whole.where(f"batch_no = {batch}")
        merge_into_zip_store(spark, delivery, store, load, blocks=8)
        so_far = so_far.unionByName(delivery)
        got = read_zip_store(spark, store, changes_of=load).collect()
        assert [tuple(r)[:-1] for r in got] == [tuple(r) for r in R.running_stats_by_zip(so_far).collect()]
        inserted = {r.seq for r in delivery.collect()}
        firsts = {z: min(r.seq for r in got if r.zip_code == z and r.seq in inserted)
                  for z in {r.zip_code for r in got if r.seq in inserted}}
        for r in got:
            assert r.change == ("inserted" if r.seq in inserted else "updated" if r.seq > firsts.get(r.zip_code, 999) else "unchanged")
    merge_into_zip_store(spark, whole.where("batch_no = 2"), store, 3, blocks=8)  # once more, as after a failure
    assert [tuple(r) for r in read_zip_store(spark, store).collect()] == [tuple(r)[:-1] for r in got]


def test_earlier_blocks_are_not_read(spark):
    whole = _feed(spark).persist()
    store = tempfile.mkdtemp(prefix="zip-store-", dir="/tmp") + "/store"
    merge_into_zip_store(spark, whole.where("batch_no <> 2"), store, 0, blocks=8)
    first = whole.where("batch_no = 2").agg({"seq": "min"}).first()[0]
    blocks = {int(path.rsplit("=", 1)[1]): path for path in glob.glob(f"{store}/0*/rows/block=*")}
    gone = [path for block, path in blocks.items() if block < first // 30]
    assert len(gone) == first // 30 > 2
    for path in gone:
        shutil.rmtree(path)
    merge_into_zip_store(spark, whole.where("batch_no = 2"), store, 1)
    got = {r.seq: tuple(r) for r in read_zip_store(spark, store).collect() if r.seq >= first}
    assert got == {r.seq: tuple(r) for r in R.running_stats_by_zip(whole).collect() if r.seq >= first}


def test_empty_store(spark):
    store = tempfile.mkdtemp(prefix="zip-store-", dir="/tmp") + "/store"
    merge_into_zip_store(spark, _feed(spark).limit(0), store, 0)
    assert read_zip_store(spark, store, changes_of=0).count() == 0
    merge_into_zip_store(spark, _feed(spark), store, 1)
    assert read_zip_store(spark, store).collect() == R.running_stats_by_zip(_feed(spark)).collect()
