"""Inbox listings: late files by UTC date, per-inbox summaries, conflicts."""

import datetime as dt

from tidelake.sources import inbox

UTC = dt.timezone.utc

# Made-up inbox listing rows for the test.
LISTING = [
    ("inbox/s1/2024-01-01/clientes.csv", dt.datetime(2024, 1, 1, 23, 59, 59, tzinfo=UTC), 10),
    ("inbox/s1/2024-01-01/transacciones.csv", dt.datetime(2024, 1, 2, 0, 0, 0, tzinfo=UTC), 10),
    ("inbox/s1/2024-01-01/reprocesar/clientes.csv", dt.datetime(2024, 1, 11, 5, 0, tzinfo=UTC), 10),
    ("inbox/s1/2024-01-01/clientes.backup.csv", dt.datetime(2024, 1, 1, 1, 0, tzinfo=UTC), 0),
    ("inbox/s2/2024-01-02/TRANSACCIONES.csv", dt.datetime(2024, 1, 2, 1, 0, tzinfo=UTC), 5),
    ("inbox/s2/2024-01-02/notas.xlsx", dt.datetime(2024, 1, 2, 1, 0, tzinfo=UTC), 5),
]


def _listing(spark):
    return spark.createDataFrame(LISTING, "path string, modified_at timestamp, size_bytes long")


def test_late_exports_use_utc_dates_whatever_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        got = {r["path"]: r["days_late"] for r in inbox.late_exports(_listing(spark)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {"inbox/s1/2024-01-01/transacciones.csv": 1, "inbox/s1/2024-01-01/reprocesar/clientes.csv": 10}


def test_inbox_summary_and_conflicts(spark):
    routed = inbox.route_exports(_listing(spark))
    summary = {r["inbox"]: tuple(r)[1:] for r in inbox.inbox_day_summary(routed).collect()}
    assert summary == {
        "inbox/s1/2024-01-01": ("2024-01-01", 3, 3, True, False, True, 1),
        "inbox/s2/2024-01-02": ("2024-01-02", 2, 1, False, False, False, 3),
    }
    conflicts = [tuple(r) for r in inbox.landing_conflicts(routed).collect()]
    assert conflicts == [("inbox/s1/2024-01-01", "clientes", 2, ["clientes.backup.csv", "clientes.csv"])]
