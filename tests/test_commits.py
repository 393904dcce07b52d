"""The commit log: entries are never overwritten, and one run at a time holds a claim."""

import threading
import time

from ledgerline.session import new_run_dir
from ledgerline.sources.commits import CommitLog


def in_threads(n, work):
    threads = [threading.Thread(target=work, args=(i,)) for i in range(n)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()


def test_updates_at_the_same_time_all_count(spark):
    path = new_run_dir(spark, "log")
    in_threads(6, lambda i: [CommitLog(spark, path).update(lambda v: {"n": v.get("n", 0) + 1}) for _ in range(5)])
    log = CommitLog(spark, path)
    assert log.last() == (30, {"n": 30})
    assert [n for n, _ in log.since(27)] == [28, 29, 30]
    assert not log.append({}, after=29) and log.last() == (30, {"n": 30})
    assert log.update(lambda v: None) == {"n": 30}


def test_entries_continue_in_the_next_folder(spark):
    log = CommitLog(spark, new_run_dir(spark, "log"))
    assert log.last() == (0, {}) and log.since() == []
    for n in (998, 999, 1000):
        assert log.append({"n": n}, after=n)
    assert log.last() == (1001, {"n": 1000}) and [n for n, _ in log.since(998)] == [999, 1000, 1001]


def test_one_run_holds_the_claim(spark):
    path, inside, most = new_run_dir(spark, "claim"), [], []

    def work(i):
        with CommitLog(spark, path).claim():
            inside.append(i)
            most.append(len(inside))
            time.sleep(0.1)
            inside.remove(i)

    in_threads(5, work)
    assert most == [1] * 5


def test_claim_of_a_lost_run_is_taken_over(spark):
    log = CommitLog(spark, new_run_dir(spark, "claim"))
    log.append({"run": "lost"}, after=0)
    begun = time.monotonic()
    with log.claim(patience=1.0):
        assert time.monotonic() - begun > 1.0


def test_file_systems_with_exclusive_rename(spark, monkeypatch):
    log = CommitLog(spark, new_run_dir(spark, "log"))
    monkeypatch.setattr("ledgerline.sources.commits.LOCAL", "none")
    assert log.append({"a": 1}, after=0) and not log.append({"a": 2}, after=0) and log.last() == (1, {"a": 1})
