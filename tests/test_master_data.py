"""Client master data on hand-made loads: versions, tie-breaks, nulls."""

from tidelake.functions.rules import standardize
from tidelake.operators.clients import client_history, client_load_diff, latest_clients

SCHEMA = "tipo_identificacion string, identificacion string, nombre string, ciudad string, load_date string"

# Made-up client loads for the test.
ROWS = [
    ("CC", "1-1", "Ana", None, "2024-01-01"),
    ("cc", "11", "Ana", None, "2024-01-02"),        # same values after staging: no new version
    ("CC", "11", "Ana", "Cali", "2024-01-03"),      # city appears: new version
    ("CC", "11", "Ana", "Cali", "2024-01-03"),      # repeated in the load
    ("CC", "11", "Ana", None, "2024-01-05"),        # city gone again: new version
    ("NIT", "9-9", "Zeta", "Pasto", "2024-01-01"),
    ("NIT", "99", "Alfa", None, "2024-01-01"),      # same load, smaller name wins
    ("NIT", "99", None, "Neiva", "2024-01-02"),
    ("CC", None, "Sin Documento", "Tunja", "2024-01-01"),
]


def test_history_versions(spark):
    df = standardize(spark.createDataFrame(ROWS, SCHEMA))
    got = sorted(tuple(r) for r in client_history(df).collect())
    assert got == [
        ("11", "2024-01-01", "2024-01-03", "CC", "Ana", None, False),
        ("11", "2024-01-03", "2024-01-05", "CC", "Ana", "Cali", False),
        ("11", "2024-01-05", None, "CC", "Ana", None, True),
        ("99", "2024-01-01", "2024-01-02", "NIT", "Alfa", None, False),
        ("99", "2024-01-02", None, "NIT", None, "Neiva", True),
    ]


def test_latest_clients_and_diff(spark):
    df = standardize(spark.createDataFrame(ROWS, SCHEMA))
    latest = {r["identificacion"]: (r["nombre"], r["ciudad"], r["load_date"]) for r in latest_clients(df).collect()}
    assert latest == {"11": ("Ana", None, "2024-01-05"), "99": (None, "Neiva", "2024-01-02")}
    diff = {r["identificacion"]: (r["change"], r["old_ciudad"], r["new_ciudad"])
            for r in client_load_diff(df, "2024-01-01", "2024-01-03").collect()}
    assert diff == {"11": ("changed", None, "Cali"), "99": ("changed", None, "Neiva")}
