import datetime as dt

from tradesentry.sources.jdbc import day_slices


def test_slices_cover_the_day_once_as_half_open_ranges():
    parts = day_slices(dt.date(2024, 1, 15), 4)
    assert len(parts) == 4
    assert parts[0].startswith('"timestamp" >= TIMESTAMP \'2024-01-15 00:00:00.000000\'')
    assert parts[-1].endswith("< TIMESTAMP '2024-01-16 00:00:00.000000'")
    for left, right in zip(parts, parts[1:]):
        assert left.split("< ")[1] == right.split(">= ")[1].split(" AND")[0]
