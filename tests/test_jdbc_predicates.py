"""Watermark ranges split into source-side predicates cover the range exactly once."""

import datetime as dt

from ledgerline.sources.jdbc import watermark_predicates

UTC = dt.timezone.utc


def test_single_range_uses_open_low_and_closed_high():
    preds = watermark_predicates("modified_date", dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 2, tzinfo=UTC))
    assert preds == ["modified_date > '2024-01-01 00:00:00' AND modified_date <= '2024-01-02 00:00:00'"]


def test_slices_are_contiguous_and_end_at_high():
    high = dt.datetime(2024, 1, 5, 6, tzinfo=UTC)
    preds = watermark_predicates("m", None, high, slices=4)
    assert len(preds) == 4
    assert preds[0].startswith("m > '1900-01-01 00:00:00'")
    assert preds[-1].endswith("m <= '2024-01-05 06:00:00'")
    for a, b in zip(preds, preds[1:]):
        assert a.split("<= ")[1] == b.split("> ")[1].split(" AND")[0]


def test_first_load_is_cut_where_the_source_has_rows():
    preds = watermark_predicates("m", None, dt.datetime(2024, 1, 5, tzinfo=UTC), 4, dt.datetime(2024, 1, 1, tzinfo=UTC))
    assert preds == [
        "m > '1900-01-01 00:00:00' AND m <= '2024-01-02 00:00:00'",
        "m > '2024-01-02 00:00:00' AND m <= '2024-01-03 00:00:00'",
        "m > '2024-01-03 00:00:00' AND m <= '2024-01-04 00:00:00'",
        "m > '2024-01-04 00:00:00' AND m <= '2024-01-05 00:00:00'",
    ]


def test_offsets_are_written_in_utc():
    ts = dt.datetime(2024, 1, 1, 2, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert "'2024-01-01 00:00:00'" in watermark_predicates("m", ts, ts + dt.timedelta(hours=1))[0]
