"""Tests that ``storage.settle`` restores the session configuration."""

import threading

from kithspark.llm import storage
from kithspark.plans.parallel import run_concurrently


def test_concurrent_writes_keep_conf_overrides_until_last_write_finishes(
    spark, monkeypatch
):
    def get_conf() -> dict:
        return {name: spark.conf.get(name) for name in storage._WHILE_SETTLING}

    first_df = spark.range(1)
    second_df = spark.range(2)
    original_conf = get_conf()
    write_barrier = threading.Barrier(2, timeout=30)
    first_done = threading.Event()

    def fake_materialize(df) -> dict:
        write_barrier.wait()
        assert df is first_df or first_done.wait(30)
        return get_conf()

    def run_first_write() -> None:
        storage.settle(first_df)
        first_done.set()

    monkeypatch.setattr(storage, "materialize", fake_materialize)
    _, observed_conf = run_concurrently(
        spark, run_first_write, lambda: storage.settle(second_df)
    )
    assert observed_conf == storage._WHILE_SETTLING and get_conf() == original_conf
