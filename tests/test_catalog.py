"""Class and series history from listing batches."""

from __future__ import annotations

import datetime as dt

import frames
from conftest import rows_of_spark
from navlake.operators import catalog as C


def _t(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


REG = [(0, "P", True, "42", "Trust", True), (1, "Q", False, "77", "Other", True)]


def _listing(spark, extra=()):
    rows = [
        (0, _t(1), "0000000042", "S000000001", "Fund", 0, "C000000001", "Core", None),
        (0, _t(1), "0000000042", "Series", "Series Name", 1, "", None, None),
        (1, _t(2), "0000000042", "S000000001", "Fund", 0, "C000000001", "Core", "AAA"),
        (2, _t(3), "0000000042", "S000000001", "Fund", 0, "C000000001", "Plus", "BBB"),
        (3, _t(4), "0000000042", "S000000002", "Other", 0, "C000000009", "New", "NEW"),
        (4, _t(5), "0000000042", "S000000001", "Fund", 0, "C000000001", "Plus", "BBB"),
        (4, _t(5), "77", "S000000003", "Hidden", 0, "C000000010", "X", "X"),
    ]
    return frames.classes(spark, rows + list(extra))


def test_versions_and_reasons(spark):
    rows = C.eligible_rows(_listing(spark), frames.registrants(spark, REG))
    hist = sorted(C.class_history(rows).collect(), key=lambda r: (r["class_id"], r["effective_date"]))
    reasons = [(r["class_id"], r["change_reason"], r["is_current"]) for r in hist]
    assert reasons == [
        ("C000000001", "new_record", False),
        ("C000000001", "ticker: 'None' → 'AAA'", False),
        ("C000000001", "name: 'Core' → 'Plus'; ticker: 'AAA' → 'BBB'", True),
        ("C000000009", "new_record", True),
    ]
    assert hist[0]["end_date"] == _t(2) and hist[1]["end_date"] == _t(3)


def test_replaying_a_batch_adds_no_version(spark):
    again = [(9, _t(9), "0000000042", "S000000001", "Fund", 0, "C000000001", "Plus", "BBB")]
    reg = frames.registrants(spark, REG)
    before = C.class_history(C.eligible_rows(_listing(spark), reg)).count()
    after = C.class_history(C.eligible_rows(_listing(spark, again), reg)).count()
    assert before == after == 4


def test_series_history_and_outcomes(spark):
    rows = C.eligible_rows(_listing(spark), frames.registrants(spark, REG))
    series = {r["series_id"]: r for r in C.series_history(rows).collect()}
    assert set(series) == {"S000000001", "S000000002"}
    assert series["S000000001"]["effective_date"] == _t(1)
    assert series["S000000001"]["last_verified_date"] == _t(5)
    per_batch = {r["batch_id"]: (r["new"], r["updated"], r["verified"], r["invalid"])
                 for r in C.batch_outcomes(rows).collect()}
    assert per_batch[0] == (1, 0, 0, 1) and per_batch[1] == (0, 1, 0, 0) and per_batch[4] == (0, 0, 1, 0)


def test_each_class_has_at_most_one_current_version(spark):
    rows = C.eligible_rows(_listing(spark), frames.registrants(spark, REG))
    hist = C.class_history(rows)
    assert hist.where("is_current").groupBy("class_id").count().where("count > 1").count() == 0


def test_batches_merged_one_by_one_equal_the_full_replay(spark):
    day = [frames.T0 + dt.timedelta(days=n) for n in range(4)]
    listed = [
        [("C000000001", "Inst", None), ("C000000002", "Retail", "AAA")],
        [("C000000001", "Inst", None), ("C000000002", "Retail", "BBB"), ("C000000003", None, "CCC")],
        [("C000000002", "Retail", "BBB"), ("bad id", "Retail", "DDD")],
        [("C000000001", "Institutional", "EEE"), ("C000000002", "Retail", "AAA"), ("C000000003", None, "CCC")],
    ]
    batches = [[(n, day[n], "0000000001", f"S00000000{1 + n % 2}", "Fund", i, *c) for i, c in enumerate(found)]
               for n, found in enumerate(listed)]
    issuers = frames.registrants(spark, [(0, "P", True, "0000000001", "Issuer", True)])

    def rows(found):
        return C.eligible_rows(frames.classes(spark, found), issuers)

    classes, series = C.class_history(rows(batches[0])), C.series_history(rows(batches[0]))
    for batch in (batches[1], batches[2], batches[1], batches[3], batches[3], batches[0]):
        classes, series = C.merge_class_batch(classes, rows(batch)), C.merge_series_batch(series, rows(batch))
        classes, series = (spark.createDataFrame(t.collect(), t.schema) for t in (classes, series))
    everything = rows([r for b in batches for r in b])
    assert rows_of_spark(classes) == rows_of_spark(C.class_history(everything))
    assert rows_of_spark(series) == rows_of_spark(C.series_history(everything))


def test_merged_listings_close_changed_versions_once(spark):
    rows = C.eligible_rows(_listing(spark), frames.registrants(spark, REG))
    history = C.class_history(rows.where("batch_id < 2"))
    listing = rows.where("batch_id in (2, 3)")
    merged = C.merge_listings(history, listing)
    assert {(r["class_id"], r["action"], r["old_name"], r["old_ticker"]) for r in merged.collect()} == {
        ("C000000001", "updated", "Core", "AAA"), ("C000000009", "new", None, None)}
    after = C.apply_listings(history, merged)
    assert rows_of_spark(after) == rows_of_spark(C.class_history(rows.where("batch_id < 4")))
    again = C.merge_listings(after, listing)
    assert {r["action"] for r in again.collect()} == {"verified"}
    assert rows_of_spark(C.apply_listings(after, again)) == rows_of_spark(after)
