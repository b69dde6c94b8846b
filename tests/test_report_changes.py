"""Changes between two editions of the reports."""

from trendlens import jobs
from trendlens.plans.report_changes import report_changes, report_positions

OLD, NEW = "2026-05-01T00:00:00Z", "2026-06-01T00:00:00Z"


def places(feed, names):
    return {(r.report, r.section, r.entry): r.position for r in report_positions(feed, names).collect()}


def test_changes_are_the_difference_of_the_positions(spark, sf001, odd):
    for tables in (sf001, odd):
        feed, names = jobs.typed_feed(spark, tables), jobs.names(spark, tables)
        old, new = (places(feed.where(f"ingested_at < timestamp '{m}'"), names) for m in (OLD, NEW))
        expected = {(*k, old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
        found = [tuple(r) for r in jobs.report_changes(spark, tables).collect()]
        assert len({k[0] for k in old}) == 6 and len(found) == len(expected) and set(found) == expected
    swapped = {(*r[:3], r[4], r[3]) for r in jobs.report_changes(spark, tables, NEW, OLD).collect()}
    assert swapped == expected


def test_equal_editions_have_no_changes(spark, sf001):
    feed, names = jobs.typed_feed(spark, sf001), jobs.names(spark, sf001)
    assert report_changes(feed, feed, names).collect() == []
    everything = {tuple(r)[3] for r in report_changes(feed.limit(0), feed, names).collect()}
    assert everything == {None}
